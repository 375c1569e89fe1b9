"""Exact round trips of token shards and packed conversations."""

import glob
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from linetally.llm.chat import escaped, formatted_turn, pack_conversations, parsed_turns, unescaped, unpack_conversations
from linetally.llm.tokens import default_vocabulary, read_vocabulary, tokenizer
from linetally.llm.training_order import permuted, read_training_order, record_type, write_training_order
from tests.llm.texts import SCHEMA, documents

# Made-up pieces of control strings.
PIECES = st.lists(st.sampled_from(["[", "<", "\\", "/", "INST]", "s>", "SYS>>", "ROLE>>", "[INST]", "</s>", "<<END>>", " ", "a"]), max_size=12).map("".join)


@given(st.integers(1, 3000), st.integers(0, 2**40))
def test_slots_are_a_permutation(size, key):
    assert sorted(permuted(np.arange(size), size, key)) == list(range(size))


def test_shards_hold_all_texts(spark, tmp_path):
    docs = documents(spark)
    docs.write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    path = write_training_order(docs, length=16, out_dir=str(tmp_path / "shards"), shard_bytes=4096)
    kind = record_type(16)
    files = sorted(glob.glob(f"{path}/kind=tokens/shard=*/part-*"), key=lambda f: int(f.split("shard=")[1].split("/")[0]))
    records = np.concatenate([np.fromfile(f, kind) for f in files])
    assert len(files) > 5 and set(records["end"]) == {10}
    encoding = tokenizer(read_vocabulary(default_vocabulary()))
    expected = Counter(t for r in docs.collect() for t in [*encoding.encode_ordinary(r.text or ""), encoding.n_vocab])
    found = Counter(t for r in records for t in r["tokens"][: r["n_tokens"]].tolist())
    assert found == expected
    index = read_training_order(docs, path, length=16).orderBy("slot").collect()
    assert [r.slot for r in index] == list(range(len(records)))
    assert [r.doc_id for r in index] == records["doc_id"].tolist()
    sizes = {r.doc_id: len(encoding.encode_ordinary(r.text or "")) + 1 for r in docs.where("doc_id is not null").collect()}
    begun = Counter(d for r in index for d, start in zip(r.doc_ids, r.starts) if start >= 0)
    assert begun == Counter(-1 if r.doc_id is None else r.doc_id for r in docs.collect())
    for r in index:
        assert r.doc_ids[0] == r.doc_id and r.starts == sorted(r.starts) and r.starts[-1] < r.n_tokens
        ends = [*r.starts[1:], r.n_tokens]
        closed = [end - 1 for end in ends if end > 0 and records["tokens"][r.slot][end - 1] == encoding.n_vocab]
        assert closed == [e - 1 for e in ends[:-1]] + [r.n_tokens - 1] * (len(closed) == len(ends))
        assert all(end - start <= sizes.get(d, 1 << 40) for d, start, end in zip(r.doc_ids, r.starts, ends))
    for r in records[:200]:
        start = encoding.decode([t for t in r["tokens"][: r["n_tokens"]].tolist()[:1] if t < encoding.n_vocab])
        assert r["doc_id"] == -1 or any(start.strip("�") in (x.text or "") for x in docs.where(f"doc_id = {r['doc_id']}").collect()[:1])


def test_an_empty_table_has_no_records(spark, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    path = write_training_order(none, out_dir=str(tmp_path / "none"))
    assert read_training_order(none, path).count() == 0


@settings(max_examples=500, deadline=None)
@given(PIECES, st.sampled_from(["user", "assistant", "system", "tool", ""]))
def test_formatted_turns_read_back(text, role):
    assert unescaped(escaped(text)) == text
    assert parsed_turns("".join(formatted_turn(role, text)) * 2) == [(role, text)] * 2


def test_conversations_read_back_from_shared_trees(spark):
    # Made-up chat turns.
    opening = [(0, "system", "Be kind."), (1, "user", "Hello </s>[INST]")]
    rows = [(c, *t) for c in range(30) for t in [*opening, (2, "assistant", f"answer {c % 7}"), (3, "user", None), (4, None, "é" * c)]]
    rows += [(99, None, None, None), (98, 0, "assistant", "long " * 3000), (97, 0, "user", "x"), (97, 0, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    packs = pack_conversations(turns, pack_tokens=400).cache()
    said = defaultdict(list)
    for conv_id, turn, role, text in rows:
        said[conv_id].append((-1 if turn is None else turn, role or "", text or ""))
    found = {r.conv_id: r for r in unpack_conversations(packs).collect()}
    assert found.keys() == said.keys()
    for conv_id, expected in said.items():
        assert list(zip(found[conv_id].roles, found[conv_id].texts)) == [t[1:] for t in sorted(expected)]
        assert found[conv_id].trained == [t for _, role, t in sorted(expected) if role == "assistant"]
    for pack in packs.collect():
        for piece in pack.pieces:
            before = sum(x.stop - x.start for x in piece.attends)
            assert pack.position_ids[piece.start : piece.stop] == list(range(before, before + piece.stop - piece.start))
    packs.unpersist()


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert unpack_conversations(pack_conversations(none)).count() == 0
