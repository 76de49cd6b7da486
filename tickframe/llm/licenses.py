"""Licences named or granted in texts, recognised by their sentences.

A text is cut into sentences, each is normalised to lower-case words and looked up among
known licence sentences, with names of copyright holders made equal. The known ones, in order,
form the text's sequence, and a licence rule holds where its own ordered sentences stand next
to each other in that sequence. Sentences that put something under a named licence, and
SPDX-License-Identifier tags, are read for any licence of the SPDX list.

Everything is made of built-in functions, and each document is judged within its row.
Null and empty texts have no licence. Repeated rows are scanned like any other.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.spdx import IDENTIFIERS, names
from tickframe.llm.storage import documents

#: Sentences of public licence texts and notices, by identifier.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "apache-header": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-use": "you may not use this file except in compliance with the License.",
    "gpl-free": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "mpl-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "apache-line": "Licensed under the Apache License, Version 2.0.",
    "mit-released": "Released under the MIT License.",
    "mit-line": "Licensed under the MIT License.",
    "gpl-work": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-line": "Licensed under the GNU General Public License, version 3.",
    "cc-by-line": "Licensed under CC BY 4.0.",
    "cc-by-sa-line": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc-line": "Licensed under CC BY-NC 4.0.",
    "mit-0-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so.",
    "isc-and-grant": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    "bsd-adverts": "All advertising materials mentioning features or use of this software must display the following acknowledgement:",
    "bsd-author": "The name of the author may not be used to endorse or promote products derived from this software without specific prior written permission.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following:",
    "wtfpl-grant": "Everyone is permitted to copy and distribute verbatim or modified copies of this license document, and changing it is allowed as long as the name is changed.",
    "gpl-1-text": "The license agreements of most software companies try to keep users at the mercy of those companies.",
    "lgpl-3-text": "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU General Public License, supplemented by the additional permissions listed below.",
    "mpl-2-text": "means each individual or legal entity that creates, contributes to the creation of, or owns Covered Software.",
    "mpl-1.1-text": "means each entity that creates or contributes to the creation of Modifications.",
    "cc0-text": "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights (defined below) upon the creator and subsequent owner(s) (each and all, an \"owner\") of an original work of authorship and/or a database (each, a \"Work\").",
    "artistic-text": "The intent of this document is to state the conditions under which a Package may be copied, such that the Copyright Holder maintains some semblance of artistic control over the development of the package, while giving the users of the package the right to use and distribute the Package in a more-or-less customary fashion, plus the right to make reasonable modifications.",
    "gfdl-1.1-text": "GNU Free Documentation License Version 1.1, March 2000",
    "gfdl-1.2-text": "GNU Free Documentation License Version 1.2, November 2002",
    "gfdl-1.3-text": "GNU Free Documentation License Version 1.3, 3 November 2008",
    "cc0-waiver": "To the extent possible under law, the copyright holder has waived all copyright and related or neighboring rights to this work.",
}

#: Licence rules: SPDX identifier and the ordered sentences that grant it.
RULES = [
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-released"]),
    ("MIT", ["mit-line"]),
    ("ISC", ["isc-grant"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["apache-header", "apache-use"]),
    ("Apache-2.0", ["apache-line"]),
    ("GPL-3.0-or-later", ["gpl-free"]),
    ("GPL-3.0-only", ["gpl-work"]),
    ("GPL-3.0-only", ["gpl-line"]),
    ("MPL-2.0", ["mpl-header"]),
    ("Unlicense", ["unlicense"]),
    ("CC-BY-4.0", ["cc-by-line"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-line"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-line"]),
    ("MIT-0", ["mit-0-grant"]),
    ("ISC", ["isc-and-grant"]),
    ("0BSD", ["0bsd-grant"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-adverts"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-author"]),
    ("Zlib", ["zlib-grant"]),
    ("BSL-1.0", ["boost-grant"]),
    ("WTFPL", ["wtfpl-grant"]),
    ("CC0-1.0", ["cc0-waiver"]),
    ("CC0-1.0", ["cc0-text"]),
    ("GPL-1.0-only", ["gpl-1-text"]),
    ("LGPL-3.0-only", ["lgpl-3-text"]),
    ("MPL-2.0", ["mpl-2-text"]),
    ("MPL-1.1", ["mpl-1.1-text"]),
    ("Artistic-1.0", ["artistic-text"]),
    ("GFDL-1.1-only", ["gfdl-1.1-text"]),
    ("GFDL-1.2-only", ["gfdl-1.2-text"]),
    ("GFDL-1.3-only", ["gfdl-1.3-text"]),
]
#: Notices of the GNU licences: one sentence, or two where a semicolon parts them.
for _family, _name, _versions in (
    ("GPL", "General", "1 2 3"),
    ("LGPL", "Library General", "2"),
    ("LGPL", "Lesser General", "2.1 3"),
    ("AGPL", "Affero General", "3"),
):
    _key = f"gnu-{_name.split()[0].lower()}"
    SENTENCES[_key] = f"you can redistribute it and/or modify it under the terms of the GNU {_name} Public License as published by the Free Software Foundation;"
    for _version in _versions.split():
        _id = f"{_family}-{_version if '.' in _version else _version + '.0'}"
        for _end, _text in (
            ("or-later", f"either version {_version} of the License, or (at your option) any later version."),
            ("only", f"version {_version} of the License."),
        ):
            SENTENCES[f"gnu-{_version}-{_end}"] = _text
            RULES.append((f"{_id}-{_end}", [_key, f"gnu-{_version}-{_end}"]))
            if (_id, _end) != ("GPL-3.0", "or-later"):
                SENTENCES[f"{_key}-{_version}-{_end}"] = f"{SENTENCES[_key][:-1]}, {_text}"
                RULES.append((f"{_id}-{_end}", [f"{_key}-{_version}-{_end}"]))

#: A licence that another one contains is not reported beside it.
CONTAINED = [("BSD-2-Clause", "BSD-3-Clause"), ("BSD-2-Clause", "BSD-4-Clause")]
#: Parts of normalised sentences that name a holder or work, and what stands for them.
HOLDERS = [
    # titles and copyright lines end without a full stop and run into the sentence below them
    (r"^(.* )?copyright (c )?([0-9]{4} )+.*?(?=(permission|redistribution and use|licensed under|this) )", ""),
    ("^contributor means", "means"),
    (
        "^neither the names? of .+ nor the names of (its|their|the|any) contributors may",
        "neither the name of the copyright holder nor the names of its contributors may",
    ),
    ("^(to the extent possible under law) .+ (has|have) waived (all copyright and related or neighboring rights to) .+", "$1 the copyright holder has waived $3 this work"),
]
#: A normalised sentence that puts something under a licence; the second group names it.
NOTICE = (
    "^(.* )?(?<!not )(?:licensed|released|distributed|available|published|provided) under "
    "(?!the following)(.+?)(?: (?:see|which|a copy|as published by|that can be found|found in) .*)?$"
)
#: Changes that bring the name in a notice to the form of the table of names.
SPELLINGS = [
    (" or (at your option )?(any )?(later|newer)( versions?)?( of the license)?", " plus"),
    (r"\b(either of|either|both|at your option|terms and conditions of|terms of)\b", " "),
    (r"\b(the|an?|licen[cs]es?|international|unported|generic)\b", " "),
    ("share alike", "sharealike"),
    ("non commercial", "noncommercial"),
    ("no deriv(ative)?s", "noderivatives"),
    (r"\s*(version|v)\s*([0-9])", " $2"),
    (" +", " "),
]
LICENSE_ID = r"\(*[A-Za-z0-9][A-Za-z0-9.+-]*\)*"
TAG = rf"(?i)SPDX-License-Identifier:[ \t]*({LICENSE_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{LICENSE_ID})*)"

#: Every known sentence holds one of these, so texts without any need no splitting.
TRIGGER = r"(?i)licen[cs]e|permission|redistribut|public domain|advertising materials|waived all copyright|contributes to the creation|which a package may be copied|automatically confer|(?:licensed|released|distributed|available|published|provided)\s+under"
#: Ends of sentences: blank lines, whatever marks a comment there, and stops. A digit after a full stop belongs to a version number, unless it is the
#: mark of a list item. Abbreviations before names and numbers end no sentence.
SENTENCE_END = r"\n[^\w\n]*\n\s*|(?<=[.:;!?])(?<!\b(?:v|V|Inc|Ltd|Corp|Co)[.])\s+(?![0-9](?![0-9]?[.)]\s))"


def normal(sentence: str) -> str:
    """Lower-case words of a sentence, the form in which sentences are compared."""
    return re.sub("[^a-z0-9]+", " ", sentence.lower()).strip()


def sentences(text: Column, ends: str) -> Column:
    """Normalised sentences of a text, list marks removed."""

    def plain(s: Column) -> Column:
        s = F.regexp_replace(F.lower(s), r"^\W*([0-9]|[a-z])[.)]\s+", "")
        s = F.trim(F.regexp_replace(s, "[^a-z0-9]+", " "))
        for pattern, same in HOLDERS:
            s = F.regexp_replace(s, pattern, same)
        return s

    return F.transform(F.split(text, ends), plain)


def looked_up(keys: Column, table: dict[str, str]) -> Column:
    """What a table holds for the keys, in order; keys it lacks are left out."""
    values = F.create_map(*(F.lit(x) for pair in table.items() for x in pair))
    return F.transform(F.filter(keys, lambda k: k.isin(*table)), lambda k: F.try_element_at(values, k))


def noticed(found: Column) -> Column:
    """Identifiers of the licences that sentences put something under."""

    def named(sentence: Column) -> Column:
        name = F.regexp_extract(sentence, NOTICE, 2)
        for pattern, same in SPELLINGS:
            name = F.regexp_replace(name, pattern, same)
        return F.transform(F.split(name, r"\b(?:and|or)\b"), lambda part: F.trim(part))

    notices = F.filter(found, lambda s: s.rlike(NOTICE))
    return looked_up(F.flatten(F.transform(notices, named)), names())


def tagged(text: Column) -> Column:
    """Identifiers in the SPDX tags of a text."""
    ids = F.flatten(
        F.transform(
            F.regexp_extract_all(text, F.lit(TAG), F.lit(1)),
            lambda tag: F.split(F.regexp_replace(F.lower(tag), r"[()]|[.]+$", ""), r"\s+"),
        )
    )
    known_ids = {name.lower(): name for name in IDENTIFIERS}
    later = {f"{key}+": name for key, name in known_ids.items() if f"{key}+" not in known_ids}
    return looked_up(ids, known_ids | later)


def known(found: Column) -> Column:
    """The identifiers of known sentences in order, as ``|a|b|c|``."""
    in_order = looked_up(found, {normal(text): name for name, text in SENTENCES.items()})
    return F.concat(F.lit("|"), F.array_join(in_order, "|"), F.lit("|"))


def recognise(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document its key, the licences found and the known sentences behind them.

    Notices often stand on a line of their own after text without a full stop, and licence
    texts wrap their sentences over lines, so both readings of line ends are tried.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    named = text.rlike(TRIGGER)
    cut = docs.select(
        F.col(key).alias(key),
        F.when(named, sentences(text, SENTENCE_END)).alias("wrapped"),
        F.when(named, sentences(text, r"\n|" + SENTENCE_END)).alias("by_line"),
        F.when(named, tagged(text)).alias("tags"),
    )
    rows = cut.select(
        key,
        known(F.col("wrapped")).alias("wrapped"),
        known(F.col("by_line")).alias("by_line"),
        F.coalesce(
            F.concat(noticed(F.concat("wrapped", "by_line")), "tags"), F.array().cast("array<string>")
        ).alias("named"),
    )
    holds = lambda rule: F.coalesce(
        F.col("wrapped").contains("|" + "|".join(rule) + "|")
        | F.col("by_line").contains("|" + "|".join(rule) + "|"),
        F.lit(False),
    )
    by_rule = F.array_compact(F.array(*(F.when(holds(rule), F.lit(name)) for name, rule in RULES)))
    granted = F.array_distinct(F.concat(by_rule, "named"))
    for part, whole in CONTAINED:
        granted = F.when(F.array_contains(granted, whole), F.array_remove(granted, part)).otherwise(granted)
    parts = F.array_distinct(
        F.filter(F.split(F.concat_ws("|", "wrapped", "by_line"), r"\|"), lambda s: s != "")
    )
    return rows.select(key, granted.alias("licenses"), parts.alias("license_sentences"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names or grants."""
    return recognise(documents(spark, data_dir)).withColumn("n_licenses", F.size("licenses"))
