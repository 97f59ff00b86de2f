import math
import re
import time
from collections import Counter

import pytest

from checkpost.llm import license_scan


def test_own_notices_come_before_those_of_the_nearest_directory(spark):
    # Invented file tree.
    files = [
        ("LICENSE", "Some words first\nreleased under the MIT license\nmore"),
        ("a/COPYING.txt", "This work is licensed under the GNU General Public License, version 3."),
        ("a/b/c/code.py", "print(1)"), ("a/own.py", "# Licensed under the Apache License, Version 2.0.\nx = 1"),
        ("ab/code.py", "The general public was there, free of charge."), ("readme", None), ("readme", ""), (None, "All rights reserved."),
        ("z/all.txt", "All rights reserved."), ("z/license.md", "nothing of the kind"),
    ]
    found = {r.path: (r.license, r.comes_from) for r in license_scan.scan_licenses(
        spark.createDataFrame([(*f, "mine") for f in files], "path string, text string, license string")).collect()}
    assert found == {
        "LICENSE": ("MIT", "LICENSE"), "a/COPYING.txt": ("GPL-3.0", "a/COPYING.txt"), "a/b/c/code.py": ("GPL-3.0", "a/COPYING.txt"),
        "a/own.py": ("Apache-2.0", "a/own.py"), "ab/code.py": ("MIT", "LICENSE"), "readme": ("MIT", "LICENSE"), None: (None, None),
        "z/all.txt": ("proprietary", "z/all.txt"), "z/license.md": ("MIT", "LICENSE"),
    }
    assert license_scan.scan_licenses(spark.createDataFrame([], "path string, text string")).count() == 0


def test_common_licences_and_their_versions(spark):
    # Invented files with the usual notices.
    gnu = ("/*\n * This {} is free software; you can redistribute it and/or modify\n * it under the terms of the GNU {}General Public License\n"
           " * as published by the Free Software Foundation; either version {}\n * of the License, or (at your option) any later version.\n */\nint x;")
    bsd = ("Copyright (c) 2020, Jane Doe\nAll rights reserved.\n\nRedistribution and use in source and binary forms, with or without\n"
           "modification, are permitted provided that the following conditions are met:\n\n2. Redistributions in binary form must reproduce it.\n")
    texts = {
        "GNU General Public License, version 2": "GPL-2.0", "GNU Lesser General Public License, version 3": "LGPL-3.0",
        "Licensed under CC BY 4.0.": "CC-BY-4.0", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", "Licensed under CC BY-SA 3.0": "CC-BY-SA-3.0",
        "MIT License": "MIT", "BSD 2-Clause License": "BSD-2-Clause", "ISC License": "ISC", "Mozilla Public License, v. 2.0": "MPL-2.0",
        "Copyright (c) 2020 Jane Doe. All rights reserved.": "proprietary", "Apache License\nVersion 2.0, January 2004": "Apache-2.0",
        gnu.format("program", "", 2): "GPL-2.0", gnu.format("library", "Lesser ", 2.1): "LGPL-2.1", bsd: "BSD-2-Clause",
        bsd + "3. Neither the name of the holder may be used.": "BSD-3-Clause", "The general public was there, free of charge.": None,
    }
    found = license_scan.scan_licenses(spark.createDataFrame([(f"f{i}", text) for i, text in enumerate(texts)], "path string, text string"))
    assert {r.path: r.license for r in found.collect()} == {f"f{i}": name for i, name in enumerate(texts.values())}


def test_tags_and_further_notices(spark):
    texts = {
        "// SPDX-License-Identifier: MIT": "MIT", "# SPDX-License-Identifier: (GPL-2.0-or-later OR MIT)": "GPL-2.0-or-later",
        "Eclipse Public License - v 2.0": "EPL-2.0", "Distributed under the terms of the GNU GPL v3": "GPL-3.0", "Distributed under the terms of the GNU LGPL v2.1": "LGPL-2.1",
        "Distributed under the Boost Software License, Version 1.0.": "BSL-1.0", "Creative Commons Zero v1.0 Universal": "CC0-1.0",
    }
    found = license_scan.scan_licenses(spark.createDataFrame([(f"f{i}", text) for i, text in enumerate(texts)], "path string, text string"))
    assert {r.path: r.license for r in found.collect()} == {f"f{i}": name for i, name in enumerate(texts.values())}


def test_scores_equal_a_plain_cosine(spark):
    templates = [("one", "alpha beta gamma delta"), ("two", "alpha omega"), ("three", "beta beta sigma tau rho")]
    words = ["alpha", "beta", "gamma", "delta", "omega", "sigma", "tau", "rho", "stranger", "other"]
    passages = [" ".join(words[(i * k + j) % 10] for j in range(1 + i % 6)) for i in range(40) for k in (1, 3, 7)]
    seen = Counter(w for _, t in templates for w in set(t.split()))
    idf = {w: 1 + math.log(3 / seen[w]) if w in seen else 1 + math.log(4) for w in words}

    def cosine(a, b):
        a, b = ({w: n * idf[w] for w, n in Counter(re.findall("[a-z]+", x)).items()} for x in (a, b))
        return sum(v * b.get(w, 0) for w, v in a.items()) / math.sqrt(sum(v * v for v in a.values()) * sum(v * v for v in b.values()))

    best = {str(i): max(cosine(p, t) for _, t in templates) for i, p in enumerate(passages)}
    found = license_scan.find_notices(spark.createDataFrame([(str(i), p) for i, p in enumerate(passages)], "path string, text string"), templates)
    assert {r.path: r.score for r in found.collect()} == pytest.approx({i: score for i, score in best.items() if score >= 0.7})


def test_long_lines_with_many_marks_take_linear_time(spark):
    line = "f(c);g(c);" * 100_000 + " license all rights reserved " + "h(c);" * 100_000
    began = time.monotonic()
    assert license_scan.find_notices(spark.createDataFrame([("a.js", line)], "path string, text string")).first().license == "proprietary"
    assert time.monotonic() - began < 60
