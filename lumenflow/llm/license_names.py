"""One-line license notices: a few words that grant rights, and the name or SPDX identifier of a license.

Notices are read in lower-cased words with one space between them. A version is reported only if the text has it;
a name without one gives the family, such as GPL.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

_LICENSE = r"(?: (?:public )?licen[sc]es?)?"
_VERSION = r"(?:(?: version | ?-?v ?| |-)(?P<version>\d(?:\.\d)?)(?:\.0)?(?:-only|-or-later)?)?"
_CUE = re.compile(r"(?:under|spdx-licen[sc]e-identifier|licen[sc]e|creativecommons\.org) ")
_GRANT = re.compile(r"(?<!\S)(?:(?:this|the) \S+ (?:is|are) )?(?:(?:dual-|dual |multi-)?licen[sc]ed|(?:re)?distributed|released|published|"
                    r"(?:made )?available|provided|offered|issued|shared|open-sourced|redistributable) $")
_ARTICLES = re.compile(r"(?:(?:the |an? |both |either )*(?:terms|conditions|terms and conditions) of )?(?:the |an? |both |either )*")
_NEXT = re.compile(r" (?:and or|or|and) (?:the |an? )?")


#: Names of usual licenses in notices of one line, short and in full.
NOTICE_NAMES = (
    "gpl", "lgpl", "agpl", "gnu gpl", "gnu lgpl", "gnu agpl", "gnu general public license", "gnu lesser general public license",
    "gnu library general public license", "gnu affero general public license", "general public license", "gfdl",
    "gnu free documentation license", "cc by", "cc by nc", "cc by sa", "cc by nd", "cc by nc sa", "cc by nc nd",
    "a creative commons", "creative commons attribution", "creative commons zero", "cc0", "apache", "apache license",
    "apache software license", "mozilla public license", "mpl", "eclipse public license", "epl", "european union public license",
    "eupl", "common development and distribution license", "cddl", "boost software license", "bsl", "artistic license",
    "sil open font license", "open font license", "ofl", "open database license", "odbl", "python software foundation license",
    "psf license", "0bsd", "zero clause bsd", "3 clause bsd", "2 clause bsd", "new bsd", "modified bsd", "revised bsd",
    "simplified bsd", "three clause bsd", "two clause bsd", "bsd", "bsd license", "freebsd license", "mit", "mit license",
    "expat license", "isc", "isc license", "zlib", "zlib license", "unlicense", "wtfpl",
)


def _versioned(family: str) -> Callable[[re.Match], str]:
    def name(found: re.Match) -> str:
        version = found["version"]
        return f"{family}-{version if '.' in version else version + '.0'}" if version else family
    return name


def _gnu(found: re.Match) -> str:
    kind = {"l": "L", "a": "A"}.get((found["kind"] or " ")[0], "")
    return _versioned(kind + "GPL")(found)


def _creative_commons(found: re.Match) -> str:
    terms = found["terms"]
    parts = [sign for sign, form in (("NC", r"\bnc\b|non-?commercial"), ("SA", r"\bsa\b|share[ -]?alike"), ("ND", r"\bnd\b|no-?deriv"))
             if re.search(form, terms)]
    return _versioned("-".join(["CC-BY", *parts]))(found)


_NAMES: list[tuple[re.Pattern, Callable[[re.Match], str]]] = [
    (re.compile(f"(?:{form})(?!\\S)"), name if callable(name) else lambda _, name=name: name)
    for form, name in [
        (r"(?:gnu )?(?:(?P<kind>lesser|library|affero) )?general public licen[sc]e(?: [al]?gpl)?"
         r"(?: as published by the free software foundation(?: inc)?(?: either)?)?" + _VERSION, _gnu),
        (r"(?:gnu )?(?P<kind>[al])?gpl" + _VERSION + _LICENSE, _gnu),
        (r"(?:gnu free documentation licen[sc]e|(?:gnu )?gfdl)" + _VERSION, _versioned("GFDL")),
        (r"(?:creative commons |cc[ -])(?:cc[ -])?(?P<terms>(?:by|attribution)(?:[ -](?:nc|sa|nd|non-?commercial|share[ -]?alike|"
         r"no-?deriv(?:ative)?s?(?: works)?))*)" + _VERSION + r"(?: international| unported| generic)?" + _LICENSE, _creative_commons),
        (r"licenses (?P<terms>by(?:-(?:nc|sa|nd))*)" + _VERSION, _creative_commons),
        (r"(?:creative commons )?(?:cc0|zero)" + _VERSION + r"(?: universal)?" + _LICENSE, _versioned("CC0")),
        (r"apache(?: software)?" + _LICENSE + _VERSION + _LICENSE, _versioned("Apache")),
        (r"(?:mozilla public licen[sc]e|mpl)(?: mpl)?" + _VERSION + _LICENSE, _versioned("MPL")),
        (r"(?:eclipse public licen[sc]e|epl)(?: epl)?" + _VERSION + _LICENSE, _versioned("EPL")),
        (r"(?:european union public licen[sc]e|eupl)(?: eupl)?" + _VERSION + _LICENSE, _versioned("EUPL")),
        (r"(?:common development and distribution licen[sc]e|cddl)(?: cddl)?" + _VERSION + _LICENSE, _versioned("CDDL")),
        (r"(?:boost software licen[sc]e|boost licen[sc]e|bsl-1\.0)(?: bsl)?" + _VERSION, "BSL-1.0"),
        (r"(?:perl )?artistic" + _LICENSE + _VERSION, _versioned("Artistic")),
        (r"(?:sil )?(?:open font licen[sc]e|ofl)(?: ofl)?" + _VERSION + _LICENSE, _versioned("OFL")),
        (r"(?:open database licen[sc]e|odbl)(?: odbl)?" + _VERSION + _LICENSE, _versioned("ODbL")),
        (r"(?:python software foundation|psf)" + _LICENSE + _VERSION + _LICENSE, _versioned("PSF")),
        (r"(?:0-?bsd|zero-clause bsd|bsd zero clause)" + _LICENSE, "0BSD"),
        (r"(?:(?:3|three)-clause |new |modified |revised )bsd" + _LICENSE + r"|bsd[ -](?:3|three)[ -]clause" + _LICENSE, "BSD-3-Clause"),
        (r"(?:(?:2|two)-clause |simplified )bsd" + _LICENSE + r"|freebsd licen[sc]e|bsd[ -](?:2|two)[ -]clause" + _LICENSE, "BSD-2-Clause"),
        (r"bsd(?:-style)?" + _LICENSE, "BSD"),
        (r"(?:mit|expat)(?:[ -]x11)?" + _LICENSE, "MIT"),
        (r"isc" + _LICENSE, "ISC"),
        (r"zlib(?: libpng)?" + _LICENSE, "Zlib"),
        (r"(?:the )?unlicen[sc]e", "Unlicense"),
        (r"wtfpl", "WTFPL"),
    ]]


def _name_at(line: str, at: int) -> tuple[str, int] | None:
    """The license with the longest name that begins at a place, and where that name ends."""
    found = [(match.end(), name(match)) for form, name in _NAMES if (match := form.match(line, at))]
    return max(found, key=lambda x: x[0])[::-1] if found else None


def named_licenses(words: list[str]) -> Iterator[tuple[str, int, int]]:
    """(license, first word of its notice, last word of its name) of every notice, in order."""
    line = " ".join(words)
    for cue in _CUE.finditer(line):
        at = cue.start()
        if at and line[at - 1] != " ":
            continue
        begin, name_at, sure = at, cue.end(), True
        if line.startswith("under", at):
            grant = _GRANT.search(line, max(0, at - 80), at)
            begin, sure = (grant.start(), True) if grant else (at, False)
            name_at = _ARTICLES.match(line, name_at).end()
        while found := _name_at(line, name_at):
            license_, end = found
            # Without a word that grants something, "under MIT" may speak of the institute.
            if sure or "licen" in line[name_at:end]:
                yield license_, line.count(" ", 0, begin), line.count(" ", 0, end)
            if not (more := _NEXT.match(line, end)):
                break
            name_at = more.end()
