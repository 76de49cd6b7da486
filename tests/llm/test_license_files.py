"""Licences in whole files: titles, copyright lines, wrapped text and comment marks."""

from __future__ import annotations

import os

import pytest

from tickframe.llm import licenses

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""
UNLICENSE = """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or
distribute this software."""
TEXTS = "/usr/share/common-licenses"


def found(spark, texts: list[str]) -> list[list[str]]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return [sorted(r.licenses) for r in licenses.recognise(docs).orderBy("doc_id").collect()]


def test_notices_below_titles_and_copyright_lines(spark):
    holder = "Copyright (c) 2020 Ann Other"  # a made-up holder
    whole = f"MIT License\n\n{holder}\n\n{MIT}"
    comment = "/*\n" + "\n".join(f" * {line}".rstrip() for line in whole.split("\n")) + "\n */\nint x;"
    texts = [whole, f"{holder}\n{MIT}", comment, f"ISC License\n\n{holder}\n\n{ISC}", f"Tool\n====\n\n{UNLICENSE}", f"Tool\n\n{MPL}"]
    want = [["MIT"], ["MIT"], ["MIT"], ["ISC"], ["Unlicense"], ["MPL-2.0"]]
    assert found(spark, texts) == want
    prose = " ".join(["These words grant nothing."] * 20_000)
    assert found(spark, [f"{prose}\n\n{MIT}\n\n{prose}", prose]) == [["MIT"], []]
    assert licenses.recognise(spark.createDataFrame([], "doc_id int, text string")).count() == 0


@pytest.mark.skipif(not os.path.isdir(TEXTS), reason="the system keeps no licence texts")
def test_whole_licence_texts(spark):
    want = {
        "Apache-2.0": ["Apache-2.0"],
        "Artistic": ["Artistic-1.0"],
        "BSD": ["BSD-3-Clause"],
        "CC0-1.0": ["CC0-1.0"],
        "GFDL-1.2": ["GFDL-1.2-only"],
        "GFDL-1.3": ["GFDL-1.3-only"],
        "GPL-1": ["GPL-1.0-only"],
        "GPL-2": ["GPL-2.0-or-later"],  # from the notice that the text recommends
        "GPL-3": ["GPL-3.0-or-later"],
        "LGPL-2.1": ["LGPL-2.1-or-later"],
        "LGPL-3": ["LGPL-3.0-only"],
        "MPL-1.1": ["MPL-1.1"],
        "MPL-2.0": ["MPL-2.0"],
    }
    held = {name: ids for name, ids in want.items() if os.path.exists(f"{TEXTS}/{name}")}
    texts = [open(f"{TEXTS}/{name}", encoding="utf-8", errors="replace").read() for name in held]
    assert dict(zip(held, found(spark, texts))) == held
