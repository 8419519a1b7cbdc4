"""Runs of repeated words against definitions applied word by word."""

import random

import pytest

from viewlake.llm.periodic_runs import collapse, find_runs, lyndon_lengths, word_runs


def plain_runs(words, min_length, min_repeats):
    found = []
    for q in range(1, len(words) // min_repeats + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - i + q
            smaller = any(all(words[k] == words[k + d] for k in range(i, i + length - d)) for d in range(1, q))
            if end > i and length >= max(min_length, min_repeats * q) and not smaller:
                found.append((i, length, q))
            i = max(end, i + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive(draw):
    words = []
    while len(words) < draw.choice([5, 20, 60]):
        words += [b"%d" % draw.randrange(3) for _ in range(draw.randrange(1, 6))] * draw.choice([1, 1, 2, 4, 6])
    return words[: draw.randrange(len(words) + 1)]


@pytest.mark.parametrize("min_length, min_repeats", [(6, 4), (3, 2)])
def test_runs_equal_the_definition(min_length, min_repeats):
    draw = random.Random(1)
    for _ in range(500):
        words = repetitive(draw)
        assert word_runs(words, min_length, min_repeats) == plain_runs(words, min_length, min_repeats)


def test_lyndon_lengths_equal_the_definition():
    draw = random.Random(2)
    for _ in range(500):
        text = [draw.randrange(3) for _ in range(draw.randrange(12))]
        ranks = [sorted(set(text)).index(x) for x in text]
        longest = [max(n for n in range(1, len(text) - i + 1) if all(text[i : i + n] < text[i + k : i + n] for k in range(1, n))) for i in range(len(text))]
        assert lyndon_lengths(ranks) == longest


def test_collapsing_keeps_the_first_period():
    words = b"so it goes on and on and on and on and on and ends".split()
    assert collapse(words, word_runs(words)) == b"so it goes on and ends".split()


def test_odd_texts(spark):
    rows = [(None, 1), ("", 2), (" \n", 3), ("a " * 50000, 4), ("é é " * 8, 5), ("é é " * 8, 5)]
    docs = spark.createDataFrame(rows, "text string, repeats int")
    found = [(r["repeats"]["n_words"], [tuple(x) for x in r["repeats"]["runs"]], r["repeats"]["collapsed"]) for r in find_runs(docs).collect()]
    assert found == [(0, [], "")] * 3 + [(50000, [(0, 50000, 1)], "a")] + [(8, [(0, 8, 1)], "é é")] * 2
    assert find_runs(docs.limit(0)).count() == 0
