"""License notices in texts, by ordered signature rules.

A rule is a regular expression over the words of a text, in lower case and joined by one
space.  Most texts hold no license, so a rule only runs where its *keyword* occurs: the longest
stretch of plain text that every match must contain.  Keywords are only looked for where one of
a few *stems*, which they share, occurs.

Rules overlap on purpose: "licensed under the MIT License" also holds the name "MIT License",
and "GNU Lesser General Public License" the start of another name.  A finding inside the interval of
another one is suppressed; of two on the same interval, the rule that comes first wins.
"""

from __future__ import annotations

import json
import re
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrition.llm.contamination import normalised_words


@dataclass(frozen=True)
class Rule:
    name: str
    license: str
    pattern: str
    strength: float
    """How surely a finding means that the text is under the license, from 0 to 1."""

    @property
    def keyword(self) -> str:
        """The longest plain text in every match: what stays once groups, sets and optional characters are cut out."""
        return max(re.split(r"\(\?:[^()]*\)(?:\?|\{[^}]*\})?|\[[^\]]*\]|.\?", self.pattern), key=len)


# License, its name, its short identifier, and its address, as patterns over words.
LICENSES = (
    ("agpl-3.0", r"(?:gnu )?affero general public licen[cs]e", r"agpl 3 0(?: only| or later)?", r"gnu org licenses agpl"),
    ("lgpl-2.1", r"(?:gnu )?lesser general public licen[cs]e (?:version |v)?2 1", r"lgpl 2 1(?: only| or later)?", r"gnu org licenses old licenses lgpl 2 1"),
    ("lgpl-3.0", r"(?:gnu )?lesser general public licen[cs]e", r"lgpl 3 0(?: only| or later)?", r"gnu org licenses lgpl"),
    ("lgpl-2.0", r"(?:gnu )?library general public licen[cs]e", r"lgpl 2 0(?: only| or later)?", r"gnu org licenses old licenses lgpl 2 0"),
    ("gpl-2.0", r"(?:gnu )?general public licen[cs]e (?:version |v)?2", r"gpl 2 0(?: only| or later)?", r"gnu org licenses old licenses gpl 2 0"),
    ("gpl-3.0", r"(?:gnu )?general public licen[cs]e (?:version |v)?3", r"gpl 3 0(?: only| or later)?", r"gnu org licenses gpl 3 0"),
    ("gfdl-1.3", r"(?:gnu )?free documentation licen[cs]e", r"gfdl 1 [123](?: only| or later)?", r"gnu org licenses fdl"),
    ("apache-1.1", r"apache (?:software )?licen[cs]e (?:version |v)?1 1", r"apache 1 1", r"apache org licenses license 1 1"),
    ("apache-2.0", r"apache (?:software )?licen[cs]e (?:version |v)?2(?: 0)?", r"apache 2 0", r"apache org licenses license 2 0"),
    ("mit", r"(?:mit|expat) licen[cs]e", r"mit", r"opensource org licenses mit"),
    ("mit-0", r"mit no attribution(?: licen[cs]e)?", r"mit 0", r"opensource org licenses mit 0"),
    ("isc", r"isc licen[cs]e", r"isc", r"opensource org licenses isc"),
    ("bsd-2-clause", r"(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd) licen[cs]e", r"bsd 2 clause", r"opensource org licenses bsd 2 clause"),
    ("bsd-3-clause", r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd) licen[cs]e", r"bsd 3 clause", r"opensource org licenses bsd 3 clause"),
    ("bsd-4-clause", r"(?:bsd 4 clause|4 clause bsd|original bsd) licen[cs]e", r"bsd 4 clause", r"spdx org licenses bsd 4 clause"),
    ("0bsd", r"(?:zero clause bsd|bsd zero clause|free public) licen[cs]e", r"0bsd", r"opensource org licenses 0bsd"),
    ("mpl-1.1", r"mozilla public licen[cs]e (?:version |v)?1 1", r"mpl 1 1", r"mozilla org mpl 1 1"),
    ("mpl-2.0", r"mozilla public licen[cs]e", r"mpl 2 0", r"mozilla org mpl 2 0"),
    ("epl-1.0", r"eclipse public licen[cs]e (?:version |v)?1(?: 0)?", r"epl 1 0", r"eclipse org legal epl v10"),
    ("epl-2.0", r"eclipse public licen[cs]e", r"epl 2 0", r"eclipse org legal epl 2 0"),
    ("eupl-1.2", r"european union public licen[cs]e", r"eupl 1 [12]", r"joinup ec europa eu collection eupl"),
    ("cddl-1.0", r"common development and distribution licen[cs]e", r"cddl 1 [01]", r"opensource org licenses cddl"),
    ("cpl-1.0", r"common public licen[cs]e", r"cpl 1 0", r"opensource org licenses cpl"),
    ("artistic-2.0", r"artistic licen[cs]e", r"artistic [12] 0", r"opensource org licenses artistic"),
    ("bsl-1.0", r"boost software licen[cs]e", r"bsl 1 0", r"boost org license 1 0"),
    ("busl-1.1", r"business source licen[cs]e", r"busl 1 1", r"mariadb com bsl11"),
    ("zlib", r"zlib(?: libpng)? licen[cs]e", r"zlib", r"opensource org licenses zlib"),
    ("ofl-1.1", r"(?:sil )?open font licen[cs]e", r"ofl 1 1", r"scripts sil org ofl"),
    ("unlicense", r"the unlicen[cs]e", r"unlicense", r"unlicense org"),
    ("wtfpl", r"do what the fuck you want to public licen[cs]e", r"wtfpl", r"wtfpl net"),
    ("ms-pl", r"microsoft public licen[cs]e", r"ms pl", r"opensource org licenses ms pl"),
    ("python-2.0", r"python software foundation licen[cs]e", r"(?:python|psf) 2 0", r"docs python org (?:[^ ]+ )?license"),
    ("postgresql", r"postgresql licen[cs]e", r"postgresql", r"opensource org licenses postgresql"),
    ("odbl-1.0", r"open (?:data commons open )?database licen[cs]e", r"odbl 1 0", r"opendatacommons org licenses odbl"),
    ("cc0-1.0", r"cc0", r"cc0 1 0", r"creativecommons org publicdomain zero"),
    ("cc-by-4.0", r"cc by 4 0", r"cc by 4 0", r"creativecommons org licenses by"),
    ("cc-by-sa", r"cc by sa", r"cc by sa [1234] 0", r"creativecommons org licenses by sa"),
    ("cc-by-nd", r"cc by nd", r"cc by nd [1234] 0", r"creativecommons org licenses by nd"),
    ("cc-by-nc", r"cc by nc", r"cc by nc [1234] 0", r"creativecommons org licenses by nc"),
    ("cc-by-nc-sa", r"cc by nc sa", r"cc by nc sa [1234] 0", r"creativecommons org licenses by nc sa"),
    ("cc-by-nc-nd", r"cc by nc nd", r"cc by nc nd [1234] 0", r"creativecommons org licenses by nc nd"),
)

# Further names of some of them.
OTHER_NAMES = (
    ("cc0-1.0", r"creative commons zero"),
    ("cc-by-4.0", r"creative commons attribution(?: international)? 4 0"),
    ("cc-by-sa", r"creative commons attribution share ?alike"),
    ("cc-by-nd", r"creative commons attribution no ?deriv(?:ative|atives|s)"),
    ("cc-by-nc", r"creative commons attribution non ?commercial"),
    ("cc-by-nc-sa", r"creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc-nd", r"creative commons attribution non ?commercial no ?deriv(?:ative|atives|s)"),
)

# Sentences that stand in the notice or text of one license only.
NOTICES = (
    ("mit", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("isc", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", r"neither the name of (?:[^ ]+ ){1,12}nor the names of (?:[^ ]+ ){0,2}contributors may be used to endorse or promote"),
    ("bsd-4-clause", r"all advertising materials mentioning features or use of this software must display"),
    ("gpl", r"this program is free software you can redistribute it and or modify it under the terms of the gnu general public licen[cs]e"),
    ("lgpl", r"this library is free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public licen[cs]e"),
    ("agpl-3.0", r"you can redistribute it and or modify it under the terms of the gnu affero general public licen[cs]e"),
    ("apache-2.0", r"you may not use this file except in compliance with the licen[cs]e you may obtain a copy of the licen[cs]e at"),
    ("mpl-2.0", r"this source code form is subject to the terms of the mozilla public licen[cs]e"),
    ("epl", r"made available under the terms of the eclipse public licen[cs]e"),
    ("cddl-1.0", r"the contents of this file are subject to the terms of the common development and distribution licen[cs]e"),
    ("bsl-1.0", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("zlib", r"in no event will the authors be held liable for any damages arising from the use of this software"),
    ("unlicense", r"this is free and unencumbered software released into the public domain"),
    ("ofl-1.1", r"this font software is licensed under the sil open font licen[cs]e"),
    ("gfdl-1.3", r"permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation licen[cs]e"),
    ("cc0-1.0", r"to the extent possible under law (?:[^ ]+ ){1,12}has waived all copyright"),
    ("public-domain", r"(?:released into|dedicated to|placed in) the public domain"),
    ("all-rights-reserved", r"all rights reserved"),
)

# Names that say which family a license belongs to, but not its version.
FAMILIES = (
    ("gpl", r"gnu general public license"),
    ("apache", r"apache license"),
    ("cc-by", r"cc by"),
    ("mit", r"mit license"),
)

_GRANT = r"(?:licensed|released|distributed|available|published|provided) under (?:the )?(?:terms of )?(?:the )?"


def signature_rules() -> list[Rule]:
    """All rules, strongest first: each license's identifier, address, grant and name, and the notices and families."""
    names = [(x, name) for x, name, _, _ in LICENSES] + list(OTHER_NAMES)
    rules = [Rule(f"identifier {x}", x, f"spdx license identifier {short}", 1.0) for x, _, short, _ in LICENSES]
    rules += [Rule(f"notice {x}", x, text, 0.95) for x, text in NOTICES]
    rules += [Rule(f"address {x}", x, address, 0.9) for x, _, _, address in LICENSES]
    rules += [Rule(f"grant {x}", x, _GRANT + name, 0.9) for x, name in (*names, *FAMILIES)]
    rules += [Rule(f"short grant {x}", x, _GRANT + short, 0.8) for x, _, short, _ in LICENSES]
    rules += [Rule(f"name {x}", x, name, 0.6) for x, name in names]
    return rules + [Rule(f"family {x}", x, name, 0.5) for x, name in FAMILIES]


# Pieces of text of which every keyword holds at least one.
STEMS = (
    "licen", "under ", "cc by", "cc0", "creative commons", "apache", "gpl", "clause", "software", "org ", "domain", "reserved",
    "artistic", "attribution", "postgresql", "odbl", "busl", "wtfpl", "mariadb", "europa", "contributors", "redistribution",
)


def by_stem(rules: list[Rule]) -> list[dict]:
    """The rules as plain values, each under the first stem in its keyword; a keyword without any is a stem of its own."""
    groups: dict[str, list[dict]] = {}
    for priority, rule in enumerate(rules):
        stem = next((x for x in STEMS if x in rule.keyword), rule.keyword)
        groups.setdefault(stem, []).append({**asdict(rule), "keyword": rule.keyword, "priority": priority})
    return [{"stem": stem, "rules": own} for stem, own in groups.items()]


_START, _END = "\x01", "\x02"


def _places(text: Column, pattern: Column) -> Column:
    """(start, end) of each match in words from 0, the end exclusive; ``text`` has a space around every word.

    Matches are marked in the text, so that their places are those of the marked words.
    """
    marked = F.split(F.btrim(F.regexp_replace(text, F.concat(F.lit("(?<= )(?:"), pattern, F.lit(")(?= )")), F.lit(f"{_START}$0{_END}"))), " ")
    numbered = F.transform(marked, lambda word, i: F.when(F.contains(word, F.lit(_START)) | F.contains(word, F.lit(_END)), F.struct(i.alias("at"), word.alias("word"))))
    edges = F.filter(numbered, lambda x: x.isNotNull())
    starts = F.filter(edges, lambda x: F.startswith(x["word"], F.lit(_START)))
    ends = F.filter(edges, lambda x: F.endswith(x["word"], F.lit(_END)))
    return F.zip_with(starts, ends, lambda a, b: F.struct(a["at"].alias("start"), (b["at"] + 1).alias("end")))


def find_licenses(docs: DataFrame, rules: list[Rule] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, ``n_words`` and ``findings``.

    A finding has ``start`` and ``end`` (words from 0, the end exclusive), ``rule``, ``license``,
    ``strength`` and ``kept``; it is not kept if it lies within another finding.  Findings are
    ordered by start, longer ones first.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower case.  A NULL or
    empty text has none.  Ids may be NULL or repeat; other columns are ignored.
    """
    rule_type = "struct<name: string, license: string, pattern: string, strength: double, keyword: string, priority: int>"
    table = json.dumps(by_stem(signature_rules() if rules is None else rules))
    known = F.from_json(F.lit(table), f"array<struct<stem: string, rules: array<{rule_type}>>>")

    def found(text: Column) -> Column:
        near = F.flatten(F.transform(F.filter(known, lambda group: F.contains(text, group["stem"])), lambda group: group["rules"]))
        applied = F.filter(near, lambda rule: F.contains(text, rule["keyword"]))
        places = lambda rule: F.transform(
            _places(text, rule["pattern"]),
            lambda x: F.struct(x["start"], -x["end"], rule["priority"], rule["name"].alias("rule"), rule["license"], rule["strength"]),
        )
        return F.flatten(F.transform(applied, places))

    words = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), normalised_words(F.col(text_col)).alias("words"))
    padded = F.array(F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")))  # as the one element of an array, the text is made once
    scanned = words.select("row", "id", F.size("words").alias("n_words"), F.transform(padded, found)[0].alias("found"))
    placed = scanned.select("row", "id", "n_words", F.explode_outer("found").alias("x")).select("row", "id", "n_words", "x.*")
    placed = placed.toDF("row", "id", "n_words", "start", "minus_end", "priority", "rule", "license", "strength")

    # In this order a finding lies within an earlier one if and only if one of those reaches its end.
    earlier = Window.partitionBy("row").orderBy("start", "minus_end", "priority").rowsBetween(Window.unboundedPreceding, -1)
    kept = F.coalesce(-F.min("minus_end").over(earlier) < -F.col("minus_end"), F.lit(True))
    finding = F.struct("start", (-F.col("minus_end")).alias("end"), "priority", "rule", "license", "strength", "kept")
    listed = placed.withColumn("kept", kept).groupBy("row", "id", "n_words").agg(F.collect_list(F.when(F.col("start").isNotNull(), finding)).alias("found"))
    ordered = F.array_sort("found", lambda a, b: F.coalesce(F.nullif(a["start"] - b["start"], F.lit(0)), F.nullif(b["end"] - a["end"], F.lit(0)), a["priority"] - b["priority"]))
    return listed.select(F.col("id").alias(id_col), "n_words", F.transform(ordered, lambda x: x.dropFields("priority")).alias("findings"))
