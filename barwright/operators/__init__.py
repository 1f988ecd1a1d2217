"""DataFrame transformations with no table I/O: cleaning, bar aggregation and ordered scans."""
