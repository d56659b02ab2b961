"""Proofs of the manifest against a tree built in plain Python, on made-up documents."""

from __future__ import annotations

from hashlib import sha256

import pytest

from reelrank.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, received string, leaf string, rank int, tree string"


def _hash(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(*values) -> str:
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root and, for each node, what stands before and after it on each level."""
    at, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
        for leaf, place in enumerate(at):
            run, digit = runs[place // 3], place % 3
            paths[leaf].append((run[:digit], run[digit + 1 :]))
            at[leaf] = place // 3
        nodes = [_hash(*run) for run in runs]
    return nodes[0], paths


def _expected(docs: list[tuple]) -> list[tuple]:
    sources: dict = {}
    for doc_id, source, lang, n_chars, text, received in docs:
        leaves = tuple(_leaf(doc_id, source, lang, n_chars, t) for t in (text, received))
        sources.setdefault(source, []).append((doc_id is not None, doc_id or 0, *leaves))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _tree([leaf for *_, leaf, _ in sorted(sources[s])]) for s in order}
    root, above = _tree([trees[s][0] for s in order])
    found = []
    for source, upper in zip(order, above):
        for (known, doc_id, leaf, received), lower in zip(sorted(sources[source]), trees[source][1]):
            siblings = [d for before, after in lower + upper for d in before + after]
            for before, after in lower + upper:
                received = _hash(*before, received, *after)
            found.append((doc_id if known else None, leaf, trees[source][0], root, _hash(*siblings), received, received == root))
    return found


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_proofs_match_a_plain_tree(spark, levels):
    sizes = {None: 4, "": 1, "a": 2, "é": 3, "z": 31, "hot": 90}
    docs = [(i * 7 % 101, s, None if i % 5 else "en", i, f"text\n{i}" * i, f"text{i}" * i if i % 2 else f"text\n{i}" * i) for s, n in sizes.items() for i in range(n)]
    docs += [(None, "hot", None, None, None, None), (5, "hot", None, None, "", "x"), (5, "hot", None, None, "", "x"), (6, "z", None, None, "long " * 99999, "")]
    rows = spark.createDataFrame([(*d, "their own", 1, "t") for d in docs], SCHEMA)
    got = [tuple(r) for r in manifest.verify_received(rows, "received", levels).collect()]
    assert sorted(got, key=repr) == sorted(_expected(docs), key=repr)
    assert 0 < sum(r[-1] for r in got) < len(got)


@pytest.mark.parametrize("count", [0, 1])
def test_no_document_and_one(spark, count):
    docs = [(1, "a", "en", 1, "t", "t")][:count]
    got = manifest.verify_received(spark.createDataFrame([(*d, None, None, None) for d in docs], SCHEMA), "received").collect()
    assert [tuple(r) for r in got] == (_expected(docs) if docs else [])
    # A lone leaf is the root, and has no siblings.
    assert all(r.leaf == r.root and r.proof_sha256 == _hash() and r.verified for r in got)
