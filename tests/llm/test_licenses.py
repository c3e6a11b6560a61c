"""License notices: planted ones are found wherever they stand, others are not."""

from __future__ import annotations

import random

from quarry.llm.licenses import NOTICES, bands_needed, find_licenses


def test_band_guarantee():
    assert (1 - 1 / 3) ** bands_needed() <= 1e-4


def test_planted_notices(spark):
    rng = random.Random(4)
    rows, expected = [], set()
    for i in range(120):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice([0, 5, 60, 3000 if i % 40 == 0 else 200]))]
        if i % 2:
            name, notice = NOTICES[i // 2 % len(NOTICES)]
            at = rng.randrange(len(words) + 1)
            words[at:at] = notice.split()
            expected.add((i, name))
        rows.append((i, " ".join(words), "x"))
    rows += [(500, None, "x"), (501, "", "x"), (502, "License", "x"), (503, "licensed under the bridge we met", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, license string")
    got = find_licenses(docs.union(docs)).collect()
    assert {(r.doc_id, r.license) for r in got} == expected and len(got) == len(expected)
    assert find_licenses(docs.where("doc_id > 600")).collect() == []


def test_versions_and_families(spark):
    header = (
        "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License "
        "as published by the Free Software Foundation; either version {} of the License, or any later version."
    )
    cases = [
        ("This work is licensed under the GNU General Public License, version 2.", {"GPL-2.0"}),
        ("This work is licensed under the GNU General Public License, version 3.", {"GPL-3.0"}),
        (header.format("library", "Lesser General", "2.1"), {"LGPL-2.1"}),
        (header.format("program", "General", "3"), {"GPL-3.0"}),
        (header.format("program", "Affero General", "3"), {"AGPL-3.0"}),
        ("Licensed under the Apache License, Version 1.1", {"Apache-1.1"}),
        ("Licensed under the Apache License, Version 7.5", set()),
        ("// SPDX-License-Identifier: (MIT OR GPL-2.0-or-later WITH Classpath-exception-2.0)\nint x;", {"MIT", "GPL-2.0"}),
        ("This is free and unencumbered software released into the public domain.", {"Unlicense"}),
    ]
    docs = spark.createDataFrame([(i, f"some words before\n{t}\nand after") for i, (t, _) in enumerate(cases)], "doc_id long, text string")
    found = {(r.doc_id, r.license) for r in find_licenses(docs).collect()}
    assert found == {(i, name) for i, (_, names) in enumerate(cases) for name in names}


def test_rows_without_an_id_stay_apart(spark):
    texts = ["SPDX-License-Identifier: MIT", "SPDX-License-Identifier: ISC", "SPDX-License-Identifier: MIT", "nothing"]
    docs = spark.createDataFrame([(None, t) for t in texts] + [(1, t) for t in texts[:2]], "doc_id long, text string")
    found = [(r.doc_id, r.license) for r in find_licenses(docs).collect()]
    assert sorted(found, key=str) == [(1, "ISC"), (1, "MIT"), (None, "ISC"), (None, "MIT")]
