"""Spelling variants against a comparison of all words with one letter changed."""

import random

from farebox.llm.spelling import spelling_variants, trie_paths, word_counts


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_force(words, ratio):
    form, result = {}, {}
    for word, n in words.items():
        others = [w for w in words if near(word, w)]
        best = min(others, key=lambda w: (-words[w], w), default=None)
        form[word] = best if best is not None and words[best] >= ratio * n else None
        result[word] = len(others)
    rows = []
    for word, n in words.items():
        root = word
        while form[root] is not None:
            root = form[root]
        rows.append((word, form[word], root, n, result[word], words.get(form[word])))
    return sorted(rows)


def test_equals_brute_force(spark):
    source = random.Random(11)
    words = {}
    for _ in range(40):
        word = "".join(source.choices("abé", k=source.randrange(1, 12)))
        for _ in range(12):
            words[word] = source.choice([1, 2, 2, 30, 45, 700])
            i = source.randrange(len(word) + 1)
            word = word[:i] + source.choice(["", "a", "b", "é", "\U0001f600"]) + word[i + source.randrange(2) :] or "a"
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    assert sorted(map(tuple, spelling_variants(table, 10).collect())) == brute_force(words, 10)


def test_equal_beginnings_have_equal_nodes(spark):
    source = random.Random(5)
    words = {"".join(source.choices("ab", k=source.randrange(1, 14))) for _ in range(900)} | {"b" * 3000, "b" * 2999}
    table = spark.createDataFrame([(w, w) for w in words], "word string, text string").repartition(5)
    node, numbered = {}, trie_paths(table).collect()
    for row in numbered:
        assert len(row.path) == len(row.text) + 1
        for depth, number in enumerate(row.path):
            assert node.setdefault(row.text[:depth], number) == number
    assert len(set(node.values())) == len(node)
    assert [r.text for r in sorted(numbered, key=lambda r: r.place)] == sorted(words)


def test_counts_long_runs_of_letters(spark):
    rows = [("Éclaircie ÉCLAIRCIE Weather's, weather",), ("WEATHER2weather short",), (None,), ("",)]
    table = spark.createDataFrame(rows, "text string").withColumnRenamed("text", "body")
    counts = dict(map(tuple, word_counts(table, 7, 1, "body").collect()))
    assert counts == {"Éclaircie": 2, "weather": 4}
    assert set(map(tuple, word_counts(table, 7, 3, "body").collect())) == {("weather", 4)}


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
