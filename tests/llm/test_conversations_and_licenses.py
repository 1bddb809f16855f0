"""Collapsed chat logs and scanned licences on rows made up for these tests."""

import textwrap

import pytest

from farebox.llm.conversations import maximal_conversations
from farebox.llm.license_texts import LICENSE_TEXTS
from farebox.llm.licenses import scan_licenses

LOG = "conv_id long, turn long, role string, text string, part int, pos int"


def test_snapshots_go(spark):
    chat = [("system", "Be brief."), ("user", "Hi"), ("assistant", "Hello <|end|>"), ("user", "Bye")]
    long = [("user", f"turn {i}") for i in range(700)]
    chats = {1: chat[:2], 2: chat, 3: chat[:3], 4: chat, 5: chat[1:], 6: [("user", None)], 7: long, 8: long[:600], 9: [chat[1], chat[0]]}
    rows = [(c, t, role, text, 0, 0) for c, turns in chats.items() for t, (role, text) in enumerate(turns)]
    rows += [*rows[:4], (None, 0, "user", "lost", 0, 0), (10, None, None, "no number", 0, 0)]
    got = maximal_conversations(spark.createDataFrame(rows, LOG)).collect()
    assert {r.conv_id for r in got} == {2, 5, 6, 7, 9, 10}
    texts = {(r.conv_id, r.part): r.text for r in got}
    assert texts[2, 0] == "<|system|>\nBe brief.<|end|>\n<|user|>\nHi<|end|>\n<|assistant|>\nHello < |end|><|end|>\n<|user|>\nBye<|end|>\n"
    assert texts[6, 0] == "<|user|>\n<|end|>\n"
    assert "".join(texts[7, p] for p in range(3)) == "".join(f"<|user|>\n{t}<|end|>\n" for _, t in long)
    assert {r.n_turns for r in got if r.conv_id == 7} == {700}


def test_no_conversations(spark):
    assert maximal_conversations(spark.createDataFrame([], LOG)).count() == 0


def test_licences_come_from_the_nearest_folder(spark):
    mit = "Released under the MIT License."
    files = {
        "LICENSE": "Licensed under the Apache License, Version 2.0.",
        "a/x.txt": "Nothing here.",
        "a/b/LICENSE.md": mit,
        "a/b/c/d/y.txt": "",
        "a/b/z.txt": "A text.\nThis work is licensed under the GNU General Public License, version 3.\nMore.",
        "a/bc/w.txt": None,
        "a/notes.txt": "We spoke of the license and the version of the work.",
    }
    rows = [(p, t, "x", "x") for p, t in files.items()] + [(None, mit, "x", "x"), (None, None, "x", "x"), ("a/x.txt", "Nothing here.", "x", "x")]
    table = spark.createDataFrame(rows, "path string, text string, license string, folder string")
    got = [(r.path, r.license, r.origin, r.license_folder) for r in scan_licenses(table).collect()]
    assert sorted(got, key=str) == sorted(
        [
            ("LICENSE", "Apache-2.0", "own", None),
            ("a/x.txt", "Apache-2.0", "inherited", ""),
            ("a/x.txt", "Apache-2.0", "inherited", ""),
            ("a/b/LICENSE.md", "MIT", "own", None),
            ("a/b/c/d/y.txt", "MIT", "inherited", "a/b"),
            ("a/b/z.txt", "GPL-3.0", "own", None),
            ("a/bc/w.txt", "Apache-2.0", "inherited", ""),
            ("a/notes.txt", "Apache-2.0", "inherited", ""),
            (None, "MIT", "own", None),
            (None, None, None, None),
        ],
        key=str,
    )
    assert scan_licenses(table.limit(0)).count() == 0


def test_notices_across_and_within_lines(spark):
    notice = max((text for name, text in LICENSE_TEXTS if name == "MIT"), key=len)
    code = "\n".join(f"value{i} = read(software, {i})" for i in range(40))
    files = {
        "LICENSE": "Licensed under the Apache License, Version 2.0.",
        "wrapped.py": "\n".join(f"# {line}" for line in textwrap.wrap(notice, 30)) + "\n" + code,
        "one_line.js": code.replace("\n", ";") + "; /* Released under the MIT License. */ " + code.replace("\n", ";"),
        "plain.py": code,
    }
    rows = [*files.items(), *((f"more/{i}.txt", "Some software and a text of other words.") for i in range(20))]
    got = {r.path: r for r in scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert [(got[p].license, got[p].origin) for p in files] == [
        ("Apache-2.0", "own"), ("MIT", "own"), ("MIT", "own"), ("Apache-2.0", "inherited"),
    ]
    assert got["wrapped.py"].similarity > 0.99


@pytest.mark.parametrize("others", [8, 2000])
def test_notices_are_told_apart_in_folders_of_any_size(spark, others):
    """Full notices, one of them shortened, and made-up terms of use that only share legal phrases with them."""
    notices = {}
    for name, text in LICENSE_TEXTS:
        notices[name] = max(notices.get(name, ""), text, key=len)
    disclaimer = notices["MIT"][notices["MIT"].index("THE SOFTWARE IS PROVIDED") :]
    files = {f"{name}/LICENSE": (f"Copyright 2020 A. Writer\n\n{text}", name) for name, text in notices.items()}
    files["short/LICENSE"] = (notices["BSD-3-Clause"].replace(", EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE", ""), "BSD-3-Clause")
    files["closed/LICENSE"] = ("All rights reserved. No part of this software may be copied or sold. " + disclaimer, None)
    files["odd/LICENSE"] = ("This software may be used on Sundays, free of charge, without warranty of any kind.", None)
    rows = [(path, text) for path, (text, _) in files.items()] + [(f"code/{i}.py", "value = read(software)") for i in range(others)]
    got = {r.path: r.license for r in scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert {path: got[path] for path in files} == {path: name for path, (_, name) in files.items()}
    assert got["code/0.py"] is None
