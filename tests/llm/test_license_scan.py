"""Licences from headers, licence files and the folders above."""

from __future__ import annotations

from importlib import resources

from scadalake.llm.license_scan import file_licences

SCHEMA = "path string, text string, license string"


def test_own_notice_then_nearest_folder(spark):
    files = [
        ("LICENSE", "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files", "x"),
        ("a/b/LICENSE.txt", "Licensed under the Apache License, Version 2.0.", "x"),
        ("a/b/c/d.py", "print(1)", "x"),
        ("a/x.py", "# licence to print: none", "x"),
        ("a/b/own.py", "# This work is licensed under the GNU General Public License, version 3.\n" + "code " * 5_000, "x"),
        ("a/b/own.py", "# This work is licensed under the GNU General Public License, version 3.\n" + "code " * 5_000, "x"),
        ("top.txt", None, None),
        (None, "Released under the MIT License.", "x"),
        ("a/bc/e.py", "", "x"),
    ]
    rows = {row.path: (row.license, row.inherited_from) for row in file_licences(spark.createDataFrame(files, SCHEMA)).collect()}
    assert rows == {
        "LICENSE": ("MIT", None),
        "a/b/LICENSE.txt": ("Apache-2.0", None),
        "a/b/c/d.py": ("Apache-2.0", "a/b"),
        "a/x.py": ("MIT", ""),
        "a/b/own.py": ("GPL-3.0", None),
        "top.txt": ("MIT", ""),
        "a/bc/e.py": ("MIT", ""),
    }


def test_no_licence_anywhere_and_no_files(spark):
    assert [tuple(row) for row in file_licences(spark.createDataFrame([("a/b", "text", "x")], SCHEMA)).collect()] == [("a/b", None, None, None)]
    assert file_licences(spark.createDataFrame([], SCHEMA)).collect() == []


def test_tags_wrapped_headers_and_full_texts(spark):
    gnu = "# This {0} is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {1}General Public License as published by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.\nimport os\n"
    texts = {file.name.removesuffix(".txt"): file.read_text("utf-8") for file in (resources.files("scadalake.llm") / "licences").iterdir()}
    files = [
        ("tag.c", "/* SPDX-License-Identifier: GPL-2.0-or-later */\nint x;", "GPL-2.0"),
        ("two.rs", "// SPDX-License-Identifier: MIT OR Apache-2.0\n", "MIT OR Apache-2.0"),
        ("gpl.py", "#!/usr/bin/python\n# Copyright 2020 Some One\n#\n" + gnu.format("program", ""), "GPL-3.0"),
        ("lgpl.py", gnu.format("library", "Lesser "), "LGPL-3.0"),
        ("agpl.py", gnu.format("program", "Affero "), "AGPL-3.0"),
        ("bsd.c", "/*\n" + texts["BSD-2-Clause"] + "\n*/\nint main() {}", "BSD-2-Clause"),
        *((f"{name}/LICENSE", "Copyright 2020 Some One\n\n" + text, name) for name, text in texts.items()),
    ]
    found = {row.path: row.license for row in file_licences(spark.createDataFrame(files, SCHEMA)).collect()}
    assert found == {path: name for path, _, name in files}


def test_unknown_several_and_older_licences(spark):
    mit, apache = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0."
    gnu = "This work is licensed under the GNU {0}General Public License, version 3."
    eclipse = "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0"
    files = [
        ("LICENSE", mit, "MIT"),
        # Made up: terms that are no public licence.
        ("vendor/acme/LICENSE", "This licence allows use by paying customers of Acme only.", "unknown"),
        ("vendor/acme/src/a.c", "int a;", "unknown"),
        ("vendor/b.c", "int b;", "MIT"),
        ("two/LICENSE-MIT", mit, "MIT"),
        ("two/LICENSE-APACHE", apache, "Apache-2.0"),
        ("two/src/lib.rs", "fn main() {}", "Apache-2.0 OR MIT"),
        ("lesser/COPYING", gnu.format(""), "GPL-3.0"),
        ("lesser/COPYING.LESSER", gnu.format("Lesser "), "LGPL-3.0"),
        ("lesser/x.c", "int x;", "LGPL-3.0"),
        ("old.java", f"/* {eclipse} */", "EPL-1.0"),
        ("new.java", f"/* {eclipse.replace('v1.0', '2.0')} */", "EPL-2.0"),
    ]
    found = {row.path: row.license for row in file_licences(spark.createDataFrame(files, SCHEMA)).collect()}
    assert found == {path: name for path, _, name in files}
