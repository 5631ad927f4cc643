"""Token records against the tokenizer itself, and damaged or shuffled reads."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from textlens.llm import token_records as tr
from textlens.llm.wordgrid import Texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [None, "", " ", "a", "Hello  world's\n\n end \t x", "é   b 😀 c ", "<|endoftext|> <|endoftext|>", "it's we'LL 12 3.4 --- ##", " lead", "trail ", "a\u0085 b", "x \xa0 \xa0", "\xa0 a", "\u3000 \u2003 b", "a<|endoftext|> b  <|endoftext|>c"]


def plain(texts):
    tokenizer = Tokenizer.from_file(PATH)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from([*"ab'sT1. \n\t  \u0085\xa0\u1680\u2003\u2028\u202f\u205f\u3000\u1000éр😀,_", "<|endoftext|>"]), max_size=14).map("".join), max_size=5))
def test_cached_ids_equal_the_tokenizer(texts):
    ids, edge = tr.encoder(PATH).encode(Texts(pa.array(texts + ODD, pa.string())))
    assert [ids[a:b].tolist() for a, b in zip(edge, edge[1:])] == plain(texts + ODD)


def test_round_trip(spark, tmp_path):
    texts = ODD + ["word " * 60_000] + ODD
    rows = [(i * 37 % 101, t, 5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(5)
    files = tr.write_token_records(docs, PATH, f"file://{tmp_path}/records")
    got = [tuple(r) for r in tr.read_token_records(files).orderBy("doc_id").collect()]
    want, start = [], 0
    for key, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = np.array(plain([text])[0] + [2], "<u4")
        want.append((key, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert got == want
    path = max(files.collect(), key=lambda r: r.records).path
    straight = list(tr.read_records(path))
    shuffled = list(tr.read_records(path, order=reversed(range(len(straight)))))
    assert [(k, i.tolist()) for k, i in reversed(shuffled)] == [(k, i.tolist()) for k, i in straight]
    assert tr.token_record_digest(docs.limit(0), PATH).count() == 0


def test_damage_is_found():
    whole = bytearray(tr.frame(b"abcdefgh"))
    assert tr.read_frame(pa.BufferReader(bytes(whole))) == b"abcdefgh"
    for place in (3, 14):
        broken = whole.copy()
        broken[place] ^= 1
        with pytest.raises(ValueError):
            tr.read_frame(pa.BufferReader(bytes(broken)))
