"""License detection rules, ordered from highest to lowest confidence.

Patterns match whole words joined by single spaces and are case-insensitive for ASCII letters, so
`CC BY-NC 4.0` is matched as `cc by nc 4 0`. Every match of a pattern must contain one of the rule's
keywords as a whole word, because the rule is skipped for texts that contain none of them.
"""

from __future__ import annotations

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A regex pattern that identifies a license. Rules listed earlier have higher priority."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    confidence: float


def _build_tier(
    confidence: float, *rules: tuple[str, str, str]
) -> tuple[LicenseRule, ...]:
    return tuple(
        LicenseRule(label, tuple(keywords.split()), pattern, confidence)
        for label, keywords, pattern in rules
    )


_LICENSE = "licen[sc]e"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_SPDX_TAG = "spdx license identifier"
_GENERAL_PUBLIC_LICENSE = f"general public {_LICENSE}"
_FSF = "as published by the free software foundation"
_CC = "creative commons attribution"
_NC = "non ?commercial"
_ND = "no ?deriv(?:s|atives|ative works)"
_SA = "share ?alike"
_CC_VERSION = "(?: [1-4] [05])?"
_CC_SITE = "creativecommons org licenses"
_OSI_SITE = "opensource org licenses?"

# Plain names of the three most common licenses, mapped to their labels.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

SPDX_TAG_RULES = _build_tier(
    1.0,
    ("mit-0", "spdx", f"{_SPDX_TAG} mit 0"),
    ("mit", "spdx", f"{_SPDX_TAG} mit"),
    ("apache-2.0", "spdx", f"{_SPDX_TAG} apache 2 0"),
    ("gpl-2.0", "spdx", f"{_SPDX_TAG} gpl 2 0(?: only| or later)?"),
    ("gpl-3.0", "spdx", f"{_SPDX_TAG} gpl 3 0(?: only| or later)?"),
    ("lgpl-2.0", "spdx", f"{_SPDX_TAG} lgpl 2 0(?: only| or later)?"),
    ("lgpl-2.1", "spdx", f"{_SPDX_TAG} lgpl 2 1(?: only| or later)?"),
    ("lgpl-3.0", "spdx", f"{_SPDX_TAG} lgpl 3 0(?: only| or later)?"),
    ("agpl-3.0", "spdx", f"{_SPDX_TAG} agpl 3 0(?: only| or later)?"),
    ("bsd-2-clause", "spdx", f"{_SPDX_TAG} bsd 2 clause"),
    ("bsd-3-clause", "spdx", f"{_SPDX_TAG} bsd 3 clause"),
    ("bsd-4-clause", "spdx", f"{_SPDX_TAG} bsd 4 clause"),
    ("0bsd", "spdx", f"{_SPDX_TAG} 0bsd"),
    ("isc", "spdx", f"{_SPDX_TAG} isc"),
    ("mpl-2.0", "spdx", f"{_SPDX_TAG} mpl 2 0"),
    ("epl-1.0", "spdx", f"{_SPDX_TAG} epl 1 0"),
    ("epl-2.0", "spdx", f"{_SPDX_TAG} epl 2 0"),
    ("eupl", "spdx", f"{_SPDX_TAG} eupl 1 [012]"),
    ("bsl-1.0", "spdx", f"{_SPDX_TAG} bsl 1 0"),
    ("busl", "spdx", f"{_SPDX_TAG} busl 1 1"),
    ("zlib", "spdx", f"{_SPDX_TAG} zlib"),
    ("cc0", "spdx", f"{_SPDX_TAG} cc0 1 0"),
    ("unlicense", "spdx", f"{_SPDX_TAG} unlicense"),
    ("proprietary", "spdx", f"{_SPDX_TAG} (?:unlicensed|licenseref proprietary)"),
)

LICENSE_TEXT_RULES = _build_tier(
    0.95,
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        "portions",
        "shall be included in all copies or substantial portions of the software",
    ),
    (
        "apache-2.0",
        "compliance",
        f"you may not use this file except in compliance with the {_LICENSE}",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    (
        "apache-1.1",
        "apache",
        "includes software developed by the apache software foundation",
    ),
    (
        "agpl-3.0",
        "affero",
        f"(?:gnu )?affero {_GENERAL_PUBLIC_LICENSE} {_FSF} (?:either )?version 3",
    ),
    (
        "lgpl-2.0",
        "library",
        f"(?:gnu )?library {_GENERAL_PUBLIC_LICENSE} {_FSF} (?:either )?version 2",
    ),
    (
        "lgpl-2.1",
        "lesser",
        f"(?:gnu )?lesser {_GENERAL_PUBLIC_LICENSE} {_FSF} (?:either )?version 2 1",
    ),
    (
        "lgpl-3.0",
        "lesser",
        f"(?:gnu )?lesser {_GENERAL_PUBLIC_LICENSE} {_FSF} (?:either )?version 3",
    ),
    (
        "gpl-1.0",
        "foundation",
        f"(?:gnu )?{_GENERAL_PUBLIC_LICENSE} {_FSF} (?:either )?version 1",
    ),
    (
        "gpl-2.0",
        "foundation",
        f"(?:gnu )?{_GENERAL_PUBLIC_LICENSE} {_FSF} (?:either )?version 2",
    ),
    (
        "gpl-3.0",
        "foundation",
        f"(?:gnu )?{_GENERAL_PUBLIC_LICENSE} {_FSF} (?:either )?version 3",
    ),
    (
        "gpl-3.0",
        "copyleft",
        f"gnu {_GENERAL_PUBLIC_LICENSE} is a free copyleft {_LICENSE} for software and other kinds",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "neither the names? of (?:[^ ]+ ){1,20}may be used to endorse",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without",
    ),
    (
        "isc",
        "distribute",
        "modify and(?: or)? distribute this software for any purpose with or",
    ),
    (
        "hpnd",
        "documentation",
        "software and its documentation for any purpose and without fee",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "epl",
        "accompanying",
        "this program and the accompanying materials are made available under",
    ),
    (
        "cddl",
        "cddl",
        "when distributing (?:covered code|the software) include this cddl header",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "bsl-1.0",
        "organization",
        "free of charge to any person or organization obtaining a copy",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("cc0", "waived", "has waived all copyright and related or neighbou?ring rights"),
    ("artistic", "perl", "modify it under the same terms as perl(?: 5)? itself"),
    (
        "postgresql",
        "agreement",
        "for any purpose without fee and without a written agreement",
    ),
    ("ncsa", "deal", "to deal with the software without restriction"),
    (
        "ofl",
        "font",
        "free of charge to any person obtaining a copy of the font software",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "beerware",
        "beer",
        "you think this stuff is worth it you can buy (?:me|us) a beer",
    ),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright",
    ),
    (
        "fsful",
        "unlimited",
        "the free software foundation gives unlimited permission to copy",
    ),
    ("unicode", "unicode", "to any person obtaining a copy of the unicode data files"),
    ("ms-pl", "governs", f"this {_LICENSE} governs use of the accompanying software"),
    (
        "cc-by",
        "unrestricted",
        "permits unrestricted use distribution and reproduction in any",
    ),
    ("classpath-exception", "classpath", "file as subject to the classpath exception"),
    (
        "us-government-work",
        "government",
        "is a work of the (?:united states|u s) government",
    ),
    (
        "proprietary",
        "unauthorized",
        "unauthorized copying of this file (?:via any medium )?is",
    ),
)

LICENSE_URL_RULES = _build_tier(
    0.9,
    ("cc-by-nc-nd", "creativecommons", f"{_CC_SITE} by nc nd"),
    ("cc-by-nc-sa", "creativecommons", f"{_CC_SITE} by nc sa"),
    ("cc-by-nc", "creativecommons", f"{_CC_SITE} by nc"),
    ("cc-by-nd", "creativecommons", f"{_CC_SITE} by nd"),
    ("cc-by-sa", "creativecommons", f"{_CC_SITE} by sa"),
    ("cc-by", "creativecommons", f"{_CC_SITE} by"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("agpl-3.0", "agpl", "gnu org licenses agpl(?: 3 0)?"),
    ("lgpl-2.1", "lgpl", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "lgpl", "gnu org licenses lgpl 3 0"),
    ("gpl-2.0", "gpl", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gpl", "gnu org licenses gpl 3 0"),
    ("gfdl", "fdl", "gnu org (?:licenses|copyleft) fdl"),
    ("mit", "opensource", f"{_OSI_SITE} mit(?: license)?"),
    ("mit", "choosealicense", "choosealicense com licenses mit"),
    ("bsd-2-clause", "opensource", f"{_OSI_SITE} bsd (?:2 clause|license)"),
    ("bsd-3-clause", "opensource", f"{_OSI_SITE} bsd 3 clause"),
    ("isc", "opensource", f"{_OSI_SITE} isc"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("bsl-1.0", "boost", "boost org license 1 0 txt"),
    ("unlicense", "unlicense", "unlicense org"),
    ("ofl", "sil openfontlicense", "(?:scripts sil org ofl|openfontlicense org)"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
    ("php", "php", "php net license [23] [0-9]+ txt"),
    ("lppl", "lppl", "latex project org lppl"),
    (
        "ogl-uk",
        "nationalarchives",
        "nationalarchives gov uk doc open government licence",
    ),
    ("w3c", "w3", "w3 org consortium legal (?:[0-9]+ )?copyright software"),
)

EXACT_NAME_RULES = _build_tier(
    0.85,
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?(?:{_LICENSE} )?{_VERSION_PREFIX}2 0(?: {_LICENSE})?",
    ),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?(?:{_LICENSE} {_VERSION_PREFIX}2|{_VERSION_PREFIX}2 {_LICENSE})",
    ),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    ("llvm-exception", "llvm", "with llvm exceptions?"),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
    (
        "agpl-3.0",
        "affero",
        f"(?:gnu )?affero (?:{_GENERAL_PUBLIC_LICENSE}|gpl) {_VERSION_PREFIX}3(?: 0)?",
    ),
    ("agpl-3.0", "agpl agplv3 agpl3", f"agpl(?: {_VERSION_PREFIX}|v)?3(?: 0)?"),
    (
        "lgpl-2.0",
        "library",
        f"(?:gnu )?library {_GENERAL_PUBLIC_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "lgpl-2.1",
        "lesser",
        f"(?:gnu )?lesser (?:{_GENERAL_PUBLIC_LICENSE}|gpl) {_VERSION_PREFIX}2 1",
    ),
    (
        "lgpl-3.0",
        "lesser",
        f"(?:gnu )?lesser (?:{_GENERAL_PUBLIC_LICENSE}|gpl) {_VERSION_PREFIX}3(?: 0)?",
    ),
    ("lgpl-2.1", "lgpl lgplv2 lgpl2", f"lgpl(?: {_VERSION_PREFIX}|v)?2 1"),
    ("lgpl-3.0", "lgpl lgplv3 lgpl3", f"lgpl(?: {_VERSION_PREFIX}|v)?3(?: 0)?"),
    (
        "gpl-1.0",
        "general",
        f"(?:gnu )?{_GENERAL_PUBLIC_LICENSE} {_VERSION_PREFIX}1(?: 0)?",
    ),
    (
        "gpl-2.0",
        "general",
        f"(?:gnu )?{_GENERAL_PUBLIC_LICENSE} (?:gpl )?{_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "gpl-3.0",
        "general",
        f"(?:gnu )?{_GENERAL_PUBLIC_LICENSE} (?:gpl )?{_VERSION_PREFIX}3(?: 0)?",
    ),
    ("gpl-2.0", "gnu", f"version 2 of the gnu {_GENERAL_PUBLIC_LICENSE}"),
    ("gpl-3.0", "gnu", f"version 3 of the gnu {_GENERAL_PUBLIC_LICENSE}"),
    ("gpl-2.0", "gpl gplv2 gpl2", f"(?:gnu )?gpl(?: {_VERSION_PREFIX}|v)?2(?: 0)?"),
    ("gpl-3.0", "gpl gplv3 gpl3", f"(?:gnu )?gpl(?: {_VERSION_PREFIX}|v)?3(?: 0)?"),
    (
        "gfdl-1.2",
        "documentation",
        f"gnu free documentation {_LICENSE} {_VERSION_PREFIX}1 2",
    ),
    (
        "gfdl-1.3",
        "documentation",
        f"gnu free documentation {_LICENSE} {_VERSION_PREFIX}1 3",
    ),
    ("mit-0", "mit", f"mit (?:no attribution|0 {_LICENSE})"),
    ("0bsd", "bsd", "(?:bsd zero clause|zero clause bsd)"),
    (
        "bsd-2-clause",
        "bsd",
        f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: {_LICENSE})?",
    ),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {_LICENSE})?",
    ),
    (
        "bsd-4-clause",
        "bsd",
        f"(?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: {_LICENSE})?",
    ),
    ("bsd-2-clause", "bsd freebsd", f"(?:simplified bsd|freebsd) {_LICENSE}"),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    ("bsd-4-clause", "bsd", f"(?:original|old) bsd {_LICENSE}"),
    (
        "mpl-1.1",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}1 1",
    ),
    (
        "mpl-2.0",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "epl-1.0",
        "eclipse epl",
        f"(?:eclipse public {_LICENSE}|epl) {_VERSION_PREFIX}1 0",
    ),
    (
        "epl-2.0",
        "eclipse epl",
        f"(?:eclipse public {_LICENSE}|epl) {_VERSION_PREFIX}2 0",
    ),
    ("artistic-1.0", "artistic", f"artistic {_LICENSE} {_VERSION_PREFIX}1 0"),
    ("artistic-2.0", "artistic", f"artistic {_LICENSE} {_VERSION_PREFIX}2 0"),
    ("bsl-1.0", "boost", f"boost software {_LICENSE}(?: {_VERSION_PREFIX}1 0)?"),
    ("elastic-2.0", "elastic", f"elastic {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("cc-by-nc-nd", "cc", f"cc by nc nd{_CC_VERSION}"),
    ("cc-by-nc-sa", "cc", f"cc by nc sa{_CC_VERSION}"),
    ("cc-by-nc", "cc", f"cc by nc{_CC_VERSION}"),
    ("cc-by-nd", "cc", f"cc by nd{_CC_VERSION}"),
    ("cc-by-sa", "cc", f"cc by sa{_CC_VERSION}"),
    ("cc-by", "cc", f"cc by (?:[1-4] [05]|{_LICENSE})"),
    ("cc-by-nc-nd", "commons", f"{_CC} {_NC} {_ND}"),
    ("cc-by-nc-sa", "commons", f"{_CC} {_NC} {_SA}"),
    ("cc-by-nc", "commons", f"{_CC} {_NC}"),
    ("cc-by-nd", "commons", f"{_CC} {_ND}"),
    ("cc-by-sa", "commons", f"{_CC} {_SA}"),
    ("cc-by", "commons", _CC),
    ("cc0", "cc0", "(?:creative commons )?cc0(?: 1 0)?(?: universal)?"),
    ("cc0", "commons", "creative commons zero"),
    (
        "cc-by-nc",
        "namensnennung",
        "namensnennung (?:nicht ?kommerziell|keine kommerzielle)",
    ),
    ("cc-by-nd", "namensnennung", "namensnennung keine bearbeitung(?:en)?"),
    (
        "cc-by-sa",
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-nc",
        "commerciale",
        "(?:attribution|paternité) pas d[ ’]utilisation commerciale",
    ),
    ("cc-by-nd", "modification", "(?:attribution|paternité) pas de modification"),
    (
        "cc-by-sa",
        "partage",
        "(?:attribution|paternité) partage dans les mêmes conditions",
    ),
    (
        "cc-by-nc",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) no ?comercial",
    ),
    (
        "cc-by-nd",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) sin ?derivadas",
    ),
    (
        "cc-by-sa",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) compartir ?igual",
    ),
    ("gpl", "générale", "licence publique générale gnu"),
    ("gpl", "licencia", "licencia pública general (?:de )?gnu"),
    ("mit", "lizenz licencia", "(?:mit lizenz|licencia mit)"),
    ("apache", "apache", "(?:apache lizenz|licencia apache|licence apache)"),
)

FAMILY_NAME_RULES = _build_tier(
    0.7,
    ("agpl", "affero", f"(?:gnu )?affero (?:{_GENERAL_PUBLIC_LICENSE}|gpl)"),
    (
        "lgpl",
        "lesser library",
        f"(?:gnu )?(?:lesser|library) (?:{_GENERAL_PUBLIC_LICENSE}|gpl)",
    ),
    ("gpl", "general", f"(?:gnu )?{_GENERAL_PUBLIC_LICENSE}"),
    ("gpl", "gnu", f"gnu (?:gpl|public {_LICENSE})"),
    ("gfdl", "gnu", f"gnu (?:free documentation {_LICENSE}|fdl)"),
    ("mit", "mit expat", f"(?:mit|expat)(?: x11| style)? {_LICENSE}d?"),
    ("mit", "mit", f"(?:{_LICENSE}d under (?:the )?|license )mit"),
    ("apache", "apache", f"apache (?:software )?{_LICENSE}"),
    ("bsd", "bsd", f"bsd(?: style| like)? {_LICENSE}d?"),
    ("isc", "isc", f"isc {_LICENSE}"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("edl", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("cpl", "common", f"common public {_LICENSE}"),
    ("cpal", "attribution", f"common public attribution {_LICENSE}"),
    ("ipl", "ibm", f"ibm public {_LICENSE}"),
    ("cddl", "development", f"common development and distribution {_LICENSE}"),
    ("eupl", "european", f"european union public {_LICENSE}"),
    ("cecill", "cecill", f"(?:cecill (?:free software )?{_LICENSE}|licence cecill)"),
    ("osl", "software", f"open software {_LICENSE}"),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("ecl", "educational", f"educational community {_LICENSE}"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    (
        "artistic",
        "artistic",
        f"(?:perl|clarified|under the(?: terms of the)?) artistic {_LICENSE}",
    ),
    ("psf", "python psf", f"(?:python software foundation|psf) {_LICENSE}"),
    ("php", "php", f"php {_LICENSE}"),
    ("ruby", "ruby", f"ruby(?: s)? {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("openssl", "openssl ssleay", f"(?:openssl|ssleay) {_LICENSE}"),
    ("openldap", "openldap", f"openldap public {_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("zlib", "zlib", f"zlib(?: libpng)? {_LICENSE}"),
    ("zpl", "zope", f"zope public {_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE}"),
    ("nasa", "nasa", "nasa open source agreement"),
    ("upl", "permissive", f"universal permissive {_LICENSE}"),
    ("mulan", "mulan", f"mulan (?:permissive software {_LICENSE}|psl)"),
    ("blueoak", "oak", f"blue oak model {_LICENSE}"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("ofl", "font", f"(?:sil )?open font {_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document) (?:and document )?(?:notice and )?{_LICENSE}",
    ),
    ("cern-ohl", "cern", f"cern (?:open hardware {_LICENSE}|ohl)"),
    ("unlicense", "unlicense", "the unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beer beerware", f"beer ?ware {_LICENSE}"),
    ("sspl", "server", f"server side public {_LICENSE}"),
    ("busl", "business", f"business source {_LICENSE}"),
    ("fsl", "functional", f"functional source {_LICENSE}"),
    ("commons-clause", "commons", f"commons clause(?: {_LICENSE} condition)?"),
    (
        "polyform",
        "polyform",
        "polyform (?:noncommercial|shield|strict|perimeter|small business)",
    ),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("openrail", "openrail rail", f"open ?rail (?:m|{_LICENSE})"),
    ("odbl", "database", f"open database {_LICENSE}"),
    ("odc-by", "commons", f"open data commons attribution {_LICENSE}"),
    ("pddl", "dedication", f"public domain dedication and {_LICENSE}"),
    ("cdla", "community", f"community data {_LICENSE} agreement"),
    ("ogl-uk", "government", f"open government {_LICENSE}"),
    ("etalab", "ouverte", "licence ouverte"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("free-art", "art", f"(?:free art {_LICENSE}|licence art libre)"),
    ("opl", "publication", f"open publication {_LICENSE}"),
    ("gutenberg", "gutenberg", f"project gutenberg(?: tm)? {_LICENSE}"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
)

HINT_RULES = _build_tier(
    0.4,
    ("agpl", "agpl", "agpl"),
    ("lgpl", "lgpl", "lgpl"),
    ("gpl", "gpl", f"(?:under (?:the )?gpl|gpl {_LICENSE}d?)"),
    ("gfdl", "gfdl", "gfdl"),
    ("eupl", "eupl", "eupl"),
    ("cddl", "cddl", "cddl"),
    ("odbl", "odbl", "odbl"),
    ("creative-commons", "commons", "creative commons"),
    ("public-domain", "domain", "(?:is|are) in the public domain"),
    ("public-domain", "gemeinfrei", "(?:ist|sind) gemeinfrei"),
    ("public-domain", "domaine", "dans le domaine public"),
    ("public-domain", "dominio", "(?:de|en el) dominio público"),
    ("non-commercial", "commercial noncommercial", f"for {_NC} (?:use|purposes) only"),
    (
        "no-ai-training",
        "train training",
        "not be used (?:to train|for training) (?:ai|machine)",
    ),
    (
        "no-ai-training",
        "mining",
        "rights are reserved including those for text and data mining",
    ),
    ("eula", "agreement", f"end user {_LICENSE} agreement"),
    (
        "proprietary",
        "proprietary",
        "(?:proprietary and confidential|confidential and proprietary)",
    ),
    ("all-rights-reserved", "reproduced", "no part of this [^ ]+ may be reproduced"),
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r[ée]serv[ée]s"),
    ("all-rights-reserved", "reservados", "todos los derechos reservados"),
    ("all-rights-reserved", "reservados", "todos os direitos reservados"),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
)

RULES = (
    SPDX_TAG_RULES
    + LICENSE_TEXT_RULES
    + LICENSE_URL_RULES
    + EXACT_NAME_RULES
    + FAMILY_NAME_RULES
    + HINT_RULES
)
