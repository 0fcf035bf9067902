"""Token files: an exact round trip against direct encoding, and the coded sequences."""

import json
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from gaugeflow.llm import tokens
from gaugeflow.llm.shared import run_folder
from gaugeflow.llm.tokens import EliasFano, TokenFile, read_tokens, write_tokens

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

TEXTS = ["Plain words, here.", None, "", "  \n\t ", "it's we'll don't' 'tis I'M", "x" * 5000,
         "naïve café ΑΣ. ΟΔΟΣ ΟΔΟΣ. İstanbul. İ!", "a1b2 3.14 (x) <b>bold</b> | a|b *** U.S.A.",
         "é ́x !́", "日本語 テキスト。 한국어!", "word " * 3000,
         "Plain words, here.", "<|endoftext|> a<|startoftext|>b", "a b c​d\x1ce"]


@pytest.mark.parametrize("values", [[], [0], [7], [0, 0, 0], [5, 5, 9, 1000, 1000, 1 << 40],
                                    list(range(0, 9000, 3)), [0] * 700 + [10**6] * 700])
def test_sequence_gives_back_every_value(values):
    about, data = EliasFano.encode(np.array(values, np.uint64)).parts()
    coded = EliasFano.read(about, b"".join(data))
    assert coded.slice(0, len(values)).tolist() == values
    assert [coded[i] for i in range(len(values))] == values


def test_sequence_is_near_the_least_size():
    ends = np.cumsum(np.random.default_rng(1).integers(1, 2000, 20_000))
    _, data = EliasFano.encode(ends).parts()
    assert sum(map(len, data)) * 8 / len(ends) < 2.5 + np.log2(ends[-1] / len(ends))


@pytest.mark.parametrize("file", [VOCABULARY, BYTES])
def test_files_hold_what_the_tokenizer_gives(spark, file):
    ids = [30, 5, None, -4, 7, 8, 9, 10, 11, 12, 13, 14, 1 << 40, 5]
    rows = list(zip(ids, TEXTS, TEXTS, strict=True))
    documents = spark.createDataFrame(rows, "doc_id long, text string, start string")
    folder = run_folder(spark, "tokens")
    manifest = write_tokens(documents, folder, file)
    got = sorted(map(tuple, read_tokens(spark, folder, manifest).collect()), key=lambda r: r[1])
    tokenizer = Tokenizer.from_file(file)
    want, at = [], 0
    for doc_id, text in sorted(zip(ids, TEXTS, strict=True),
                               key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        data = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        want.append((doc_id, at, len(data), zlib.crc32(np.array(data, "<u4").tobytes())))
        at += len(data)
    assert got == want
    one = TokenFile(f"{folder}/{manifest[-1]['file']}")
    assert zlib.crc32(one.tokens(len(one) - 1).tobytes()) == want[-1][3]


def test_empty_table_has_no_files(spark):
    folder = run_folder(spark, "tokens")
    manifest = write_tokens(spark.createDataFrame([], "doc_id long, text string"), folder, BYTES)
    assert manifest == [] and read_tokens(spark, folder, manifest).count() == 0


def _encoded(tokenizer, texts, together=64):
    encoder = tokens._encoder(tokenizer.to_str())
    return [np.frombuffer(x, encoder.kind).tolist() for i in range(0, len(texts), together)
            for x in encoder(texts[i:i + together])]


def test_words_give_the_ids_of_whole_texts():
    pick = random.Random(2)
    signs = [*"abAZéÉİıſßǅ01_'’.,!-\t\n \x1c\x85中\U0001f600<>/Σσ", "क़", "́", "ͅ"]
    texts = ["".join(pick.choices(signs, k=pick.randint(0, 30))) for _ in range(5000)]
    for lowers in (True, False):
        definition = json.loads(Tokenizer.from_file(VOCABULARY).to_str())
        if not lowers:
            definition["normalizer"]["normalizers"].pop()
        tokenizer = Tokenizer.from_str(json.dumps(definition))
        want = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
        assert _encoded(tokenizer, texts) == want
