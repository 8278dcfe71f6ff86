"""The hash-tree manifest against a plain walk over small made-up rows."""

import hashlib
import zlib

import pytest

from bramble.llm import merkle_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def climb(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf its siblings (left, right) level by level."""
    proofs, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for i, p in enumerate(at):
            first = p // 3 * 3
            proofs[i].append(("".join(nodes[first:p]), "".join(nodes[p + 1:first + 3])))
            at[i] = p // 3
        nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


def expected(rows: list[tuple]) -> list[tuple]:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    parts = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r))) for s in sources]
    climbed = [climb([leaf_of(r) for r in part]) for part in parts]
    root, tops = climb([subroot for subroot, _ in climbed])
    out = []
    for part, (subroot, proofs), top in zip(parts, climbed, tops):
        for row, proof in zip(part, proofs):
            changed = row
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0 and row[4] is not None:
                changed = (*row[:4], row[4].replace("\n", ""))
            folded = leaf_of(changed)
            for left, right in proof + top:
                folded = digest(left, folded, right)
            out.append((row[0], leaf_of(row), subroot, root, digest(*[a + b for a, b in proof + top]), folded, folded == root))
    return out


def made_up_rows() -> list[tuple]:
    rows = [(i, "big", "en", i, f"line {i}\nnext") for i in range(100, 190)]
    rows += [(i, s, None, None, "é\n" * i) for i, s in enumerate(["b", "a", "ab", "é", "=", ""])]
    rows += [(50, None, "en", 0, None), (None, "b", "en", 3, "a\nb"), (7, "b", "en", 1, "x"), (7, "b", "en", 1, "y")]
    return rows + [(60, "b", "de", 2, "same\n")] * 2 + [(61, "a", "de", 40_000, "long\n" * 8_000)]


@pytest.mark.parametrize("rows", [made_up_rows(), [(1, "one", "en", 3, "a\nb")], []], ids=["many", "lone", "none"])
def test_proofs_against_a_plain_walk(spark, tmp_path, rows, monkeypatch):
    monkeypatch.setattr(merkle_manifest, "BROADCAST_NODES", 4)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = [tuple(r) for r in merkle_manifest.document_manifest(spark, str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted(expected(rows) if rows else [], key=str)


def test_extra_columns_with_clashing_names_stay(spark):
    rows = spark.createDataFrame([(i, "p", f"{i:064x}", "kept") for i in range(5)], "id long, tree string, place string, level string")
    got = merkle_manifest.manifest(rows, "tree", "id", "place").collect()
    assert len(got) == 5 and {r.level for r in got} == {"kept"} and {r.tree for r in got} == {"p"}
