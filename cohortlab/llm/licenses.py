"""Finding licence statements in texts with ordered signature rules, in Spark column expressions only."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters that separate words, once A-Z is lower-cased: ASCII other than digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Signature:
    """A regex over lower-case words joined by single blanks. It is tried only on texts that hold one of ``keywords``.

    It must begin and end with whole words. Higher priorities win over lower ones.
    """

    name: str
    label: str
    priority: int
    keywords: tuple[str, ...]
    pattern: str


# Licences by identifier: how their names are written in full, how they are abbreviated, and words of which each
# spelling holds one. Punctuation is already blank, so "2.0" reads "2 0".
LICENCES = {
    "gpl-1.0": (r"gnu general public license v(?:ersion )?1(?: 0)?", r"gpl ?v?1(?: 0)?", "gnu gpl gplv1 gpl1"),
    "gpl-2.0": (r"gnu general public license v(?:ersion )?2(?: 0)?", r"gpl ?v?2(?: 0)?", "gnu gpl gplv2 gpl2"),
    "gpl-3.0": (r"gnu general public license v(?:ersion )?3(?: 0)?", r"gpl ?v?3(?: 0)?", "gnu gpl gplv3 gpl3"),
    "lgpl-2.1": (r"gnu (?:lesser|library) general public license v(?:ersion )?2(?: [01])?", r"lgpl ?v?2(?: [01])?", "gnu lgpl lgplv2 lgpl2"),
    "lgpl-3.0": (r"gnu lesser general public license v(?:ersion )?3(?: 0)?", r"lgpl ?v?3(?: 0)?", "gnu lgpl lgplv3 lgpl3"),
    "agpl-3.0": (r"gnu affero general public license(?: v(?:ersion )?3(?: 0)?)?", r"agpl ?v?3(?: 0)?", "affero agpl agplv3 agpl3"),
    "gfdl-1.3": (r"gnu free documentation license(?: v(?:ersion )?1(?: [1-3])?)?", r"gfdl(?: 1 [1-3])?", "gnu gfdl"),
    "apache-1.1": (r"apache (?:software )?license v(?:ersion )?1 1", r"apache 1 1", "apache"),
    "apache-2.0": (r"apache (?:software )?license v(?:ersion )?2(?: 0)?", r"apache 2(?: 0)?", "apache"),
    "mit": (r"(?:mit|expat) licen[cs]e", r"(?:mit|expat)", "mit expat"),
    "mit-0": (r"mit no attribution(?: license)?", r"mit 0", "mit"),
    "isc": (r"isc licen[cs]e", r"isc", "isc"),
    "bsd-2-clause": (r"(?:simplified bsd|bsd 2 clause|2 clause bsd|freebsd) licen[cs]e", r"bsd 2 clause", "bsd freebsd"),
    "bsd-3-clause": (r"(?:new bsd|modified bsd|bsd 3 clause|3 clause bsd) licen[cs]e", r"bsd 3 clause", "bsd"),
    "bsd-4-clause": (r"(?:original bsd|bsd 4 clause|4 clause bsd) licen[cs]e", r"bsd 4 clause", "bsd"),
    "0bsd": (r"(?:zero clause bsd|bsd zero clause) licen[cs]e", r"0bsd", "bsd 0bsd"),
    "mpl-1.1": (r"mozilla public license v(?:ersion )?1(?: [01])?", r"mpl 1 [01]", "mozilla mpl"),
    "mpl-2.0": (r"mozilla public license(?: v(?:ersion )?2(?: 0)?)?", r"mpl 2(?: 0)?", "mozilla mpl"),
    "epl-1.0": (r"eclipse public license v(?:ersion )?1(?: 0)?", r"epl 1(?: 0)?", "eclipse epl"),
    "epl-2.0": (r"eclipse public license v(?:ersion )?2(?: 0)?", r"epl 2(?: 0)?", "eclipse epl"),
    "eupl-1.2": (r"european union public licen[cs]e(?: v(?:ersion )?1(?: [12])?)?", r"eupl(?: 1 [12])?", "european eupl"),
    "cddl-1.0": (r"common development and distribution license(?: v(?:ersion )?1(?: [01])?)?", r"cddl(?: 1 [01])?", "distribution cddl"),
    "cpl-1.0": (r"common public license(?: v(?:ersion )?1(?: 0)?)?", r"cpl 1 0", "common cpl"),
    "artistic-2.0": (r"(?:perl )?artistic license(?: v(?:ersion )?[12](?: 0)?)?", r"artistic [12] 0", "artistic"),
    "bsl-1.0": (r"boost software license(?: v(?:ersion )?1(?: 0)?)?", r"bsl 1 0", "boost bsl"),
    "zlib": (r"zlib(?: libpng)? licen[cs]e", r"zlib", "zlib"),
    "unlicense": (r"the unlicense", r"unlicense", "unlicense"),
    "wtfpl": (r"do what the fuck you want to public license", r"wtfpl", "fuck wtfpl"),
    "python-2.0": (r"(?:python software foundation|psf) licen[cs]e(?: v(?:ersion )?2)?", r"psf 2 0", "python psf"),
    "postgresql": (r"postgresql licen[cs]e", r"postgresql", "postgresql"),
    "ofl-1.1": (r"(?:sil )?open font license(?: v(?:ersion )?1(?: 1)?)?", r"ofl 1 1", "font ofl"),
    "odbl-1.0": (r"open database licen[cs]e(?: v(?:ersion )?1(?: 0)?)?", r"odbl(?: 1 0)?", "database odbl"),
    "odc-by-1.0": (r"open data commons attribution licen[cs]e(?: v(?:ersion )?1(?: 0)?)?", r"odc by(?: 1 0)?", "commons odc"),
    "pddl-1.0": (r"(?:open data commons )?public domain dedication and licen[cs]e", r"pddl(?: 1 0)?", "dedication pddl"),
    "cc0-1.0": (r"creative commons (?:zero|cc0)(?: v(?:ersion )?1(?: 0)?| 1 0)?", r"cc0(?: 1 0)?", "commons cc0"),
    "cc-by": (r"creative commons attribution(?: [1-4] [05])?(?: (?:international|unported|generic))?(?: licen[cs]e)?", r"cc by(?: [1-4] [05])?", "commons cc"),
    "cc-by-sa": (r"creative commons attribution share ?alike(?: [1-4] [05])?", r"cc by sa(?: [1-4] [05])?", "commons cc"),
    "cc-by-nd": (r"creative commons attribution no ?deriv(?:atives|s)(?: [1-4] [05])?", r"cc by nd(?: [1-4] [05])?", "commons cc"),
    "cc-by-nc": (r"creative commons attribution non ?commercial(?: [1-4] [05])?", r"cc by nc(?: [1-4] [05])?", "commons cc"),
    "cc-by-nc-sa": (r"creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?", r"cc by nc sa(?: [1-4] [05])?", "commons cc"),
    "cc-by-nc-nd": (r"creative commons attribution non ?commercial no ?deriv(?:atives|s)(?: [1-4] [05])?", r"cc by nc nd(?: [1-4] [05])?", "commons cc"),
    "ms-pl": (r"microsoft public license", r"ms pl", "microsoft ms"),
    "ms-rl": (r"microsoft reciprocal license", r"ms rl", "microsoft ms"),
    "openssl": (r"openssl licen[cs]e", r"openssl", "openssl"),
    "php-3.01": (r"php licen[cs]e(?: v(?:ersion )?3(?: 0(?: ?1)?)?)?", r"php 3 01", "php"),
    "ruby": (r"ruby licen[cs]e", r"ruby", "ruby"),
    "vim": (r"vim licen[cs]e", r"vim", "vim"),
    "w3c": (r"w3c (?:software )?(?:notice and )?licen[cs]e", r"w3c", "w3c"),
    "bigscience-rail": (r"(?:bigscience )?(?:open)?rail (?:m )?licen[cs]e", r"(?:open)?rail m", "rail openrail"),
    "busl-1.1": (r"business source licen[cs]e(?: v(?:ersion )?1(?: 1)?)?", r"busl 1 1", "business busl"),
    "sspl-1.0": (r"server side public licen[cs]e(?: v(?:ersion )?1)?", r"sspl(?: 1 0)?", "server sspl"),
    "elastic-2.0": (r"elastic licen[cs]e(?: v(?:ersion )?2(?: 0)?)?", r"elastic 2 0", "elastic"),
}

# The ways a licence is stated, strongest first: a machine-readable tag, a grant, a link to a list of licences, the full
# name, and the short name of a "licence". {name} is either spelling.
FORMS = {
    "tag": (4, r"spdx license identifier {short}(?: only| or later)?"),
    "grant": (3, r"(?:licensed|released|distributed|published|available|covered|provided) (?:under|by) (?:the )?(?:terms of )?(?:the )?(?:{title}|{short})"),
    "link": (3, r"(?:opensource org|spdx org|choosealicense com) licenses? {short}"),
    "title": (2, r"(?:{title})"),
    "short": (1, r"{short} licen[cs]e[ds]?"),
}

STATEMENTS = (
    Signature("all rights", "proprietary", 1, ("reserved",), r"all rights reserved"),
    Signature("public domain", "public-domain", 2, ("domain",), r"(?:released|dedicated|placed)? ?(?:in|into|to) the public domain"),
    Signature("no licence", "none", 2, ("license", "licence"), r"no licen[cs]e (?:is )?granted"),
)


_GNU = r"as published by the free software foundation (?:either )?version"
_NAMES = r"(?:[^ ]+ ){1,20}"

# Sentences of the licences themselves. Those that several licences share have a lower priority, and a family's label.
BODIES = (
    Signature("mit permission", "mit", 3, ("hereby",), r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Signature("free permission", "mit", 2, ("hereby",), r"permission is hereby granted free of charge"),
    Signature("mit condition", "mit", 2, ("substantial",), r"this permission notice shall be included in all copies or substantial portions of the software"),
    Signature("boost permission", "bsl-1.0", 3, ("hereby",), r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    Signature("font permission", "ofl-1.1", 3, ("hereby",), r"permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    Signature("font sale", "ofl-1.1", 3, ("font",), r"neither the font software nor any of its individual components in original or modified versions may be sold by itself"),
    Signature("isc permission", "isc", 3, ("hereby",), r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted provided that"),
    Signature("0bsd permission", "0bsd", 3, ("hereby",), r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted the software"),
    Signature("postgresql permission", "postgresql", 3, ("hereby",), r"permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    Signature("hpnd permission", "hpnd", 3, ("hereby",), r"permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted"),
    Signature("bsd permission", "bsd", 2, ("redistribution",), r"redistribution and use in source and binary forms"),
    Signature("bsd source", "bsd", 2, ("redistributions",), r"redistributions of source code must retain the (?:above )?copyright notice"),
    Signature("bsd binary", "bsd", 2, ("redistributions",), r"redistributions in binary form must reproduce the (?:above )?copyright notice"),
    Signature("bsd endorsement", "bsd-3-clause", 3, ("endorse",), rf"neither the names? of {_NAMES}may be used to endorse or promote products"),
    Signature("bsd advertising", "bsd-4-clause", 3, ("advertising",), r"all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    Signature("zlib origin", "zlib", 3, ("misrepresented",), r"the origin of this software must not be misrepresented"),
    Signature("zlib altered", "zlib", 3, ("plainly",), r"altered source versions must be plainly marked as such"),
    Signature("unlicense dedication", "unlicense", 3, ("unencumbered",), r"this is free and unencumbered software released into the public domain"),
    Signature("wtfpl permission", "wtfpl", 3, ("fuck",), r"you just do what the fuck you want to"),
    Signature("apache copyright grant", "apache-2.0", 3, ("irrevocable",), r"each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license"),
    Signature("gpl-2 preamble", "gpl-2.0", 3, ("freedom",), r"the licenses for most software are designed to take away your freedom to share and change it"),
    Signature("gpl-3 preamble", "gpl-3.0", 3, ("copyleft",), r"the gnu general public license is a free copyleft license for software and other kinds of works"),
    Signature("agpl preamble", "agpl-3.0", 3, ("copyleft",), r"the gnu affero general public license is a free copyleft license for software and other kinds of works"),
    Signature("gnu verbatim", "gpl", 2, ("verbatim",), r"everyone is permitted to copy and distribute verbatim copies of this license document"),
    Signature("artistic preamble", "artistic-1.0", 3, ("intent",), r"the intent of this document is to state the conditions under which a package may be copied"),
    Signature("cc0 waiver", "cc0-1.0", 3, ("waived",), r"waived all copyright and related or neighbou?ring rights"),
    Signature("cc deed", "creative-commons", 2, ("redistribute",), r"copy and redistribute the material in any medium or format"),
)

# What files say at their top.
NOTICES = (
    Signature("apache notice", "apache-2.0", 3, ("compliance",), r"you may not use this (?:file|work|software) except in compliance with the license"),
    Signature("apache foundation notice", "apache-2.0", 3, ("asf",), r"licensed to the apache software foundation asf under one or more contributor license agreements"),
    Signature("gpl-2 notice", "gpl-2.0", 4, ("gnu",), rf"gnu general public license {_GNU} 2"),
    Signature("gpl-3 notice", "gpl-3.0", 4, ("gnu",), rf"gnu general public license {_GNU} 3"),
    Signature("lgpl-2 notice", "lgpl-2.1", 4, ("gnu",), rf"gnu (?:lesser|library) general public license {_GNU} 2(?: 1)?"),
    Signature("lgpl-3 notice", "lgpl-3.0", 4, ("gnu",), rf"gnu lesser general public license {_GNU} 3"),
    Signature("agpl notice", "agpl-3.0", 4, ("gnu",), rf"gnu affero general public license {_GNU} 3"),
    Signature("gpl copy", "gpl", 2, ("gnu",), r"you should have received a copy of the gnu general public license"),
    Signature("lgpl copy", "lgpl", 2, ("gnu",), r"you should have received a copy of the gnu (?:lesser|library) general public license"),
    Signature("mpl notice", "mpl-2.0", 3, ("mpl",), r"if a copy of the mpl was not distributed with this file"),
    Signature("bsd file notice", "bsd", 3, ("bsd",), r"governed by a bsd style license"),
    Signature("mit file notice", "mit", 3, ("mit",), r"governed by an mit style license"),
)

LINKS = (
    *[
        Signature(f"cc {terms} link", f"cc-{terms.replace(' ', '-')}", 3, ("creativecommons",), rf"creativecommons org licenses {terms}(?: [1-4] [05])?")
        for terms in ("by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd")
    ],
    Signature("cc0 link", "cc0-1.0", 3, ("creativecommons",), r"creativecommons org publicdomain zero(?: 1 0)?"),
    Signature("public domain link", "public-domain", 3, ("creativecommons",), r"creativecommons org publicdomain mark(?: 1 0)?"),
    Signature("apache-2 link", "apache-2.0", 3, ("apache",), r"apache org licenses license 2 0"),
    Signature("apache-1.1 link", "apache-1.1", 3, ("apache",), r"apache org licenses license 1 1"),
    *[
        Signature(f"{label} link", label, 3, ("gnu",), rf"gnu org (?:licenses (?:old licenses )?|copyleft ){words}")
        for label, words in {"gpl-2.0": "gpl 2 0", "gpl-3.0": "gpl 3 0", "lgpl-2.1": "lgpl 2 [01]", "lgpl-3.0": "lgpl 3 0", "agpl-3.0": "agpl(?: 3 0)?", "gfdl-1.3": "fdl(?: 1 [1-3])?", "gpl": "gpl", "lgpl": "(?:lgpl|lesser)"}.items()
    ],
    Signature("mpl-2 link", "mpl-2.0", 3, ("mozilla",), r"mozilla org (?:en us )?mpl 2 0"),
    Signature("mpl-1.1 link", "mpl-1.1", 3, ("mozilla",), r"mozilla org mpl (?:mpl )?1 1"),
    Signature("epl-1 link", "epl-1.0", 3, ("eclipse",), r"eclipse org (?:legal|org documents) epl (?:v10|1 0)"),
    Signature("epl-2 link", "epl-2.0", 3, ("eclipse",), r"eclipse org (?:legal|org documents) epl (?:v20|2 0)"),
    Signature("boost link", "bsl-1.0", 3, ("boost",), r"boost org license 1 0"),
    Signature("font link", "ofl-1.1", 3, ("ofl",), r"(?:sil org|openfontlicense org) ofl"),
    Signature("unlicense link", "unlicense", 3, ("unlicense",), r"unlicense org"),
    Signature("odbl link", "odbl-1.0", 3, ("opendatacommons",), r"opendatacommons org licenses odbl"),
    Signature("odc-by link", "odc-by-1.0", 3, ("opendatacommons",), r"opendatacommons org licenses by"),
    Signature("pddl link", "pddl-1.0", 3, ("opendatacommons",), r"opendatacommons org licenses pddl"),
)


def licence_signatures() -> list[Signature]:
    """Every form of every licence; then sentences of licences, notices, links and statements that need no name."""
    return [
        Signature(f"{label} {form}", label, priority, tuple(words.split()), pattern.format(title=title, short=short))
        for form, (priority, pattern) in FORMS.items()
        for label, (title, short, words) in LICENCES.items()
    ] + [*BODIES, *NOTICES, *LINKS, *STATEMENTS]


def phrase_signatures(phrases: dict[str, str], priority: int = 2) -> list[Signature]:
    """Fixed phrases of lower-case words, each with its label. A phrase's last word is its keyword."""
    return [Signature(phrase, label, priority, (phrase.split()[-1],), phrase) for phrase, label in phrases.items()]


def _blanks(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _matches(text: Column, pattern: Column) -> Column:
    """What a pattern matches at each word where it does, overlapping ones too; each with the blank after it."""
    return F.regexp_extract_all(text, F.concat(F.lit("(?<= )(?=((?:"), pattern, F.lit(") ))")), F.lit(1))


def _places(text: Column, pattern: Column, matches: Column) -> Column:
    """Where ``matches``, at least one, start and end, in words from 0.

    The text is cut wherever one starts. A match may reach over the next cut, so its length is its own, not its piece's.
    """
    pieces = F.split(text, F.concat(F.lit("(?<= )(?=(?:"), pattern, F.lit(") )")))

    def add(state: Column, item: Column) -> Column:
        place = F.struct(state["at"].alias("start"), (state["at"] + item["size"]).alias("end"))
        return F.struct((state["at"] + item["step"]).alias("at"), F.array_append(state["found"], place).alias("found"))

    sizes = F.zip_with(matches, F.slice(pieces, 2, F.size(matches)), lambda match, piece: F.struct(_blanks(match).alias("size"), _blanks(piece).alias("step")))
    first = F.struct((_blanks(pieces[0]) - 1).alias("at"), F.expr("CAST(array() AS array<struct<start:int,end:int>>)").alias("found"))
    return F.aggregate(sizes, first, add, lambda state: state["found"])


_DETECTION = "struct<start:int,end:int,priority:int,rule:int,name:string,label:string,suppressed:boolean>"


def _suppress(found: Column, priorities: int) -> Column:
    """Mark detections that lie inside one of the same or a higher priority.

    In order of start, longest first, only an earlier detection can hold a later one; so one pass that keeps the
    furthest end of each priority decides every detection.
    """

    def add(state: Column, item: Column) -> Column:
        reach = F.array_max(F.slice(state["reach"], item["priority"], priorities))
        marked = F.struct(*[item[c] for c in ("start", "end", "priority", "rule", "name", "label")], (reach >= item["end"]).alias("suppressed"))
        further = F.transform(state["reach"], lambda end, i: F.when(i == item["priority"] - 1, F.greatest(end, item["end"])).otherwise(end))
        return F.struct(further.alias("reach"), F.array_append(state["kept"], marked).alias("kept"))

    first = F.struct(F.array_repeat(F.lit(-1), priorities).alias("reach"), F.expr(f"CAST(array() AS array<{_DETECTION}>)").alias("kept"))
    order = F.transform(
        found,
        lambda d: F.struct(d["start"], (-d["end"]).alias("back"), (-d["priority"]).alias("low"), d["rule"], d["end"], d["priority"], d["name"], d["label"]),
    )
    return F.aggregate(F.array_sort(order), first, add, lambda state: state["kept"])


def find_licences(docs: DataFrame, signatures: list[Signature], text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Scan every whole text: the columns in ``keep``, n_words and detections, one row per input row.

    Words are runs of other characters than ``SEPARATORS``, after lower-casing A-Z. A detection has the signature's
    place in the list (``rule``), name and label, the words it covers (``start`` from 0, ``end`` exclusive), and
    ``suppressed``: it lies within a detection of the same or a higher priority. Equal places go to the higher
    priority, then to the earlier signature. Null and empty texts have no words and no detections. Everything happens
    within the row, so nothing is shuffled.
    """
    priorities = max(s.priority for s in signatures)
    rules = F.array(
        *[
            F.struct(
                F.lit(s.priority).alias("priority"),
                F.lit(i).alias("rule"),
                F.lit(s.name).alias("name"),
                F.lit(s.label).alias("label"),
                F.array(*map(F.lit, s.keywords)).alias("keywords"),
                F.lit(s.pattern).alias("pattern"),
            )
            for i, s in enumerate(signatures)
        ]
    )
    # by first letter, so that most words are ruled out after a few comparisons
    initials: dict[str, list[str]] = {}
    for word in sorted({word for s in signatures for word in s.keywords}):
        initials.setdefault(word[0], []).append(word[1:])
    keywords = "|".join(f"{first}(?:{'|'.join(rests)})" for first, rests in initials.items())
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = docs.select(*keep, F.concat(F.lit(" "), F.trim(F.regexp_replace(lowered, SEPARATORS, " ")), F.lit(" ")).alias("_words"))
    gated = words.select(
        *keep,
        "_words",
        F.when(F.col("_words") == "  ", 0).otherwise(_blanks(F.col("_words")) - 1).cast("long").alias("n_words"),
        F.array_distinct(F.regexp_extract_all("_words", F.lit(f" ({keywords})(?= )"), F.lit(1))).alias("_keywords"),
    )
    tried = F.filter(rules, lambda rule: F.arrays_overlap(rule["keywords"], F.col("_keywords")))
    matched = F.transform(tried, lambda rule: F.struct(rule.alias("rule"), _matches(F.col("_words"), rule["pattern"]).alias("matches")))
    found = F.flatten(
        F.transform(
            F.filter(matched, lambda one: F.size(one["matches"]) > 0),
            lambda one: F.transform(
                _places(F.col("_words"), one["rule"]["pattern"], one["matches"]),
                lambda place: F.struct(place["start"], place["end"], *[one["rule"][c] for c in ("priority", "rule", "name", "label")]),
            ),
        )
    )
    empty = F.expr(f"CAST(array() AS array<{_DETECTION}>)")
    return gated.select(*keep, "n_words", F.when(F.size("_keywords") > 0, _suppress(found, priorities)).otherwise(empty).alias("detections"))
