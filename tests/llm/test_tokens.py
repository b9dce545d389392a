"""Token files and byte-level BPE against the tokenizer libraries."""

from __future__ import annotations

import base64
import random
import zlib
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from hostlogs.llm.byte_bpe import SPLIT_PATTERN, BytePairCodec, encode_documents
from hostlogs.llm.token_files import TokenFile, checksum_documents, read_token_index, write_token_files


def test_token_files(spark, odd_docs, odd_rows, no_docs, tokenizer_dir, tmp_path):
    vocabulary = Path(tokenizer_dir, "word_bpe_49k.json").read_text()
    folder = f"{tmp_path}/tokens"
    write_token_files(odd_docs, folder, vocabulary, end_id=2, sequence_length=16)
    index = read_token_index(spark, folder)
    library = Tokenizer.from_str(vocabulary)
    ids = {text: [*library.encode(text or "", add_special_tokens=False).ids, 2] for _, text in odd_rows}
    rows = sorted(checksum_documents(index).collect(), key=lambda r: r.start)
    assert [r.id for r in rows] == sorted((i for i, _ in odd_rows), key=lambda i: -1 if i is None else i)
    by_id = {i: ids[text] for i, text in odd_rows if i is not None}
    start = 0
    for r in rows:
        assert r.start == start
        start += r.n_tokens
        if r.id is not None:
            assert (r.n_tokens, r.ids_crc32) == (len(by_id[r.id]), zlib.crc32(np.array(by_id[r.id], "<u4").tobytes()))
    for file, in index.select("file").distinct().collect():
        opened = TokenFile(file)
        total = sum(r.n_tokens for r in index.filter(index.file == file).collect())
        whole = opened.tokens(0, total)
        numbers = range(-(-total // 16))
        masked = [i.as_py() for n in numbers for i, m in zip(*opened.sequence(n), strict=True) if m.as_py()]
        assert masked == whole.tolist()
    write_token_files(no_docs, f"{tmp_path}/none", vocabulary, end_id=2)
    assert checksum_documents(read_token_index(spark, f"{tmp_path}/none")).collect() == []


def test_byte_pairs_equal_the_library(odd_rows, tokenizer_dir):
    file = Path(tokenizer_dir, "byte_bpe_50k.tiktoken").read_bytes()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file.splitlines())}
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    letters = "ab  \n\t é'sllre1½Ⅷ\x1c\x85汉🙂_.,"
    texts = [text or "" for _, text in odd_rows] + ["a" * n for n in (127, 128, 129, 130, 2001)]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randrange(80))) for _ in range(500)]
    texts += ["".join(rng.choice("theaionsr") for _ in range(300)) for _ in range(50)]
    codec = BytePairCodec(file, max_remembered=100)
    for start in range(0, len(texts), 50):
        part = texts[start : start + 50]
        for text, ids in zip(part, codec.encode_batch(part), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
            assert codec.decode(ids) == text.encode()


def test_very_long_pieces(tokenizer_dir):
    file = Path(tokenizer_dir, "byte_bpe_50k.tiktoken").read_bytes()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file.splitlines())}
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(2)
    codec = BytePairCodec(file)
    for letters, size in (("etaoinshrdlucmfwypvbgkqjxz", 1_000_000), ("a", 100_000), ("ab", 50_000), ("ü汉e", 20_000)):
        text = "".join(rng.choices(letters, k=size))
        assert np.frombuffer(codec.encode_batch([text])[0], "<u4").tolist() == library.encode_ordinary(text)


def test_encode_documents(odd_docs, odd_rows, no_docs, tokenizer_dir):
    file = Path(tokenizer_dir, "byte_bpe_50k.tiktoken").read_bytes()
    rows = encode_documents(odd_docs, file).collect()
    assert sorted(bytes(r.decoded) for r in rows) == sorted((t or "").encode() for _, t in odd_rows)
    assert all(len(r.ids) == 4 * r.n_tokens for r in rows)
    assert encode_documents(no_docs, file).collect() == []
