"""Notices are told apart, and files inherit from the nearest directory with a licence file."""

from __future__ import annotations

from quarry.llm.licenses import TEMPLATES, file_licenses


def test_notices_and_inheritance(spark):
    filler = "some words of the work that is under the house and all rights of way\n" * 3
    rows = [(f"own/{name}/{k}.py", f"{filler}# {text}\n{filler}", name) for name, texts in TEMPLATES.items() for k, text in enumerate(texts)]
    rows += [("a/LICENSE", "Released under the MIT License.", "MIT"), ("a/b/c/x.py", filler, "MIT"), ("a/b/COPYING.txt", filler, "MIT"),
             ("a/d/license.md", "Licensed under the Apache License, Version 2.0", "Apache-2.0"), ("a/d/e/y.py", None, "Apache-2.0"), ("a/d/z.py", "", "Apache-2.0"),
             ("ab/q.py", filler, None), ("top.py", filler, None), (None, filler, None), ("a/b/c/x.py", filler, "MIT")]
    files = spark.createDataFrame([(*r, 1) for r in rows], "path string, text string, expected string, directory int").drop("directory").repartition(3)
    found = file_licenses(files).collect()
    assert len(found) == len(rows)
    assert [r for r in found if r.license != r.expected] == []
    assert {r.path: r.inherited_from for r in found if r.inherited_from} == {
        "a/b/c/x.py": "a", "a/b/COPYING.txt": "a", "a/d/e/y.py": "a/d", "a/d/z.py": "a/d"}
    assert file_licenses(files.limit(0)).collect() == []


def test_root_licence(spark):
    files = spark.createDataFrame([("LICENSE", "All rights reserved."), ("x/y.py", "text")], "path string, text string")
    assert {r.path: r.inherited_from for r in file_licenses(files).collect()} == {"LICENSE": None, "x/y.py": ""}
