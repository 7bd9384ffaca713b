import json
import os
import random
import zlib

import numpy as np
import pytest
from pyarrow import fs

from lakeforge.llm import token_files
from lakeforge.llm.elias_fano import EliasFano
from lakeforge.llm.mixing import mix_sizes, mixed_documents
from lakeforge.llm.token_files import TokenFile, read_token_documents, write_token_files

DOCS = "doc_id long, text string, source string, size string"


def test_sources_meet_their_targets(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * rng.choice([3, 20, 150])), rng.choice(["b", "a", None, "c", "a", "a"]), "x") for i in range(1200)]
    rows += [(5000, None, "a", "x"), (5001, "", "empty", "x"), (None, "w w", "a", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    found = mix_sizes(docs).collect()
    assert len(found) == len(rows)
    size = {}
    for r in found:
        size[r["source"]] = size.get(r["source"], 0) + r["size"]
    order = ["a", "b", "c", "empty", None]
    target, weight = {}, {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    left = 1.5 * sum(size.values())
    while True:
        level = (left - sum(2 * size[s] for s in target)) / sum(weight[s] for s in order if s not in target)
        full = [s for s in order if s not in target and level * weight[s] > 2 * size[s]]
        if not full:
            break
        target |= dict.fromkeys(full)
    target = {s: 2 * size[s] if s in target else level * weight[s] for s in order}
    for s in order:
        own = [r for r in found if r["source"] == s]
        assert all(r["source_size"] == size[s] and r["target"] == pytest.approx(target[s]) for r in own)
        # what rounding leaves is made good with the smallest documents, here of 3 and 20 words
        assert abs(sum(r["copies"] * r["size"] for r in own) - target[s]) <= 10
    assert {r["copies"] for r in found} <= {0, 1, 2}
    again = mix_sizes(docs.repartition(5)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    mix = mixed_documents(docs)
    assert mix.columns == docs.columns and mix.count() == sum(r["copies"] for r in found)
    assert mix_sizes(docs.limit(0)).count() == 0


def test_elias_fano_round_trip():
    rng = np.random.default_rng(0)
    for values in ([], [0], [7], [5, 2**63, 2**64 - 1], [0, 0, 0], [2**40], np.cumsum(rng.integers(0, 900, 2000)), np.cumsum(rng.integers(0, 2, 700))):
        coded = EliasFano.from_bytes(EliasFano.encode(np.array(values, dtype=np.uint64)).to_bytes())
        assert coded.decode().tolist() == list(values)
        assert [coded.select(i) for i in range(0, len(values), 37)] == list(values[::37])


@pytest.mark.parametrize("name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_token_files_hold_every_id(spark, tmp_path, name, by_word):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        definition = file.read()
    texts = ["Plain words here.", None, "", "\x01 odd\x01 \x0b tabs\tand\nlines", "don't SHOUT, İstanbul ſ é", "x" * 5000,
             "<|endoftext|> in<|endoftext|>side", "　wide space", "again " * 3000]
    rows = [(3 * i - 6, t) for i, t in enumerate(texts)] + [(None, "no id"), (0, "a repeated id"), (0, "a repeated id")]
    folder = str(tmp_path)
    files = write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), folder, definition, 1, by_word)
    found = sorted(read_token_documents(files, folder).collect(), key=lambda r: r["start"])
    tokenizer, start = Tokenizer.from_str(definition), 0
    for row, (doc_id, text) in zip(found, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")), strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids))
        start += len(ids)
    first = files.orderBy("start").first()
    file = TokenFile(fs.LocalFileSystem(), f"{folder}/{first['name']}")
    assert sum(len(file.ids(i)) for i in range(len(file))) == first["ids"]
    none = write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder, definition, 1, by_word)
    assert read_token_documents(none, folder).count() == 0


def test_ids_that_lie_far_apart(spark, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    ids = [-(2**63), -5, 0, 2**63 - 1]
    files = write_token_files(spark.createDataFrame([(i, "a text") for i in ids], "doc_id long, text string").coalesce(1), str(tmp_path), definition, 1, True)
    assert sorted(r["doc_id"] for r in read_token_documents(files, str(tmp_path)).collect()) == ids


def test_few_known_words_give_the_same_ids(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdé,.'9", k=rng.randint(1, 9))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=60)).encode() for _ in range(50)]
    expected = token_files.encoder(definition, False)[0](texts)
    monkeypatch.setattr(token_files, "CACHE_BYTES", 30_000)
    encode, _ = token_files.encoder.__wrapped__(definition, True)
    assert [encode([t])[0] for t in texts] == expected


def definition_of(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def test_cutting_words_by_kind_keeps_every_id():
    rng = random.Random(3)
    parts = [*map(chr, range(128)), *"aAsStTlLdDrReEvVmMjJ''''    ", *"̸̣́̌éÉİſΣßǰª٣²K　\u0085한하字",
             "<|endoftext|>", "<|EndOfText|>", "'ll", "word", "Word", "don't"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))).encode() for _ in range(6000)]  # made up for the test
    lower_case = definition_of("word_bpe_49k.json")
    as_written = json.loads(lower_case)
    as_written["normalizer"]["normalizers"].pop()
    for definition in (lower_case, json.dumps(as_written)):
        whole, _ = token_files.encoder.__wrapped__(definition, False)
        encode, _ = token_files.encoder.__wrapped__(definition, True)
        assert encode(texts) == whole(texts)


def test_a_word_is_encoded_once_in_any_case_and_next_to_any_sign(monkeypatch):
    import tokenizers

    class Recorder:
        """A tokenizer that notes what it is given."""

        asked = []
        real_class = tokenizers.Tokenizer

        @classmethod
        def from_str(cls, definition):
            recorder = cls()
            recorder.real = cls.real_class.from_str(definition)
            return recorder

        def __getattr__(self, name):
            return getattr(self.real, name)

        def encode_batch_fast(self, texts, **options):
            self.asked.extend(texts)
            return self.real.encode_batch_fast(texts, **options)

    monkeypatch.setattr(tokenizers, "Tokenizer", Recorder)
    encode, _ = token_files.encoder.__wrapped__(definition_of("word_bpe_49k.json"), True)
    encode([b"Known words, (KNOWN) words; known: Words!", b'"Known" WORDS.'])
    assert " ".join(Recorder.asked).lower().count("known") == 1
