"""Archives, token files, packing, dialogues and the pipeline: round trips and exact counts."""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from syncwright.llm import chat, packing, tokenfiles, tokens, warc
from syncwright.llm.tokens import TextEncoder
from tests.llm.corpora import documents, frame


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_archives_give_every_page_back(spark, tmp_path):
    pages = [(1, "http://b.example.com/x?q=1", "<p>é</p>"), (2, "https://a.example.org:81/", "<p>é</p>"), (3, None, None),
             (4, "not a url", ""), (5, "http://b.example.com/x?q=1", "other"), (6, "http://[bad", "x" * 100_000)]
    directory = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "warc"))
    found = {r["page_id"]: r for r in warc.read_archives(directory).collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in found.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("response", None), 4: ("revisit", 3), 5: ("response", None), 6: ("response", None)}
    for page_id, _, html in pages:
        record = found[page_id]
        assert record["payload_bytes"] == len((html or "").encode())
        assert bytes(found[record["refers_to"] or page_id]["payload"]).decode() == (html or "")
    assert {r["page_id"] for r in warc.look_up(directory, ["http://b.example.com/x?q=1", "http://absent.example/"]).collect()} == {1, 5}


def test_archives_of_no_pages(spark, tmp_path):
    directory = warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert warc.read_archives(directory).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_tokenizers_own(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [t for _, t in documents()] + ["It's <|endoftext|> here, isn't it?"]
    ids, starts = TextEncoder(open(path).read()).encode(pa.array(texts, pa.string()))
    own = Tokenizer.from_file(path)
    for k, text in enumerate(texts):
        assert ids[starts[k] : starts[k + 1]].tolist() == own.encode(text or "", add_special_tokens=False).ids


def test_sweeps_fill_sequences_without_overlap():
    rng = np.random.default_rng(7)
    for size in (1, 7, 50):
        counts = {int(n): int(rng.integers(1, 40)) for n in rng.integers(1, size + 1, 12)}
        plan = packing.sweep(counts, size)
        used = {}
        for k, (length, rank, per, sequence, offset) in enumerate(plan):
            until = plan[k + 1][1] if k + 1 < len(plan) and plan[k + 1][0] == length else counts[length]
            for ahead in range(until - rank):
                places = used.setdefault(sequence + ahead // per, set())
                start = offset + ahead % per * length
                assert start + length <= size and not places & set(range(start, start + length))
                places |= set(range(start, start + length))
        assert all(places == set(range(len(places))) for places in used.values())


def test_packed_pieces_hold_all_ids(spark, vocabulary):
    docs = frame(spark).where("doc_id is not null").dropDuplicates(["doc_id"])
    rows = packing.pack(docs, vocabulary, size=256).collect()
    own = Tokenizer.from_file(vocabulary)
    expected = set()
    for i, text in documents():
        ids = np.array([*own.encode(text or "", add_special_tokens=False).ids, packing.END], "<u4")
        expected |= {(i, k // 256, k, len(ids[k : k + 256]), zlib.crc32(ids[k : k + 256].tobytes())) for k in range(0, len(ids), 256)}
    assert {(r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows} == expected
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 256
    assert packing.pack(docs.limit(0), vocabulary).count() == 0


def test_token_counts_across_block_borders(spark, tmp_path, vocabulary):
    places = tokenfiles.write_token_files(frame(spark), str(tmp_path / "tokens"), vocabulary, 49407)
    own = Tokenizer.from_file(vocabulary)
    expected = sorted(len(own.encode(t or "", add_special_tokens=False).ids) for _, t in [*documents(), documents()[0], (None, "no id here")])
    for block in (7, 1000, 1 << 20):
        counts = tokenfiles.count_tokens(places, 49407, block_tokens=block)
        assert sorted(r["n_tokens"] for r in places.join(counts, ["file", "ordinal"]).collect()) == expected


def test_places_of_documents_are_not_broadcast(spark, tmp_path, vocabulary):
    frame(spark).write.parquet(str(tmp_path / "documents.parquet"))
    counted = tokenfiles.document_tokens(spark, str(tmp_path))
    join = next(line for line in counted._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line)
    assert "SortMergeJoin" in join and "ordinal" in join
    assert counted.count() == frame(spark).count()


def test_tokens_behind_the_last_separator_are_a_document(spark, tmp_path):
    path = str(tmp_path / "made.tokens")
    np.array([5, 6, 0, 0, 7, 8, 9], "<u2").tofile(path)
    open(str(tmp_path / "empty.tokens"), "wb").close()
    files = spark.createDataFrame([(path,), (str(tmp_path / "empty.tokens"),)], "file string")
    rows = tokenfiles.count_tokens(files, 0, block_tokens=2).orderBy("ordinal").collect()
    assert [(r["ordinal"], r["start"], r["n_tokens"]) for r in rows] == [(0, 0, 2), (1, 3, 0), (2, 4, 3)]


def test_each_speaker_is_the_assistant_once(spark):
    # Made-up turns; one tries to close its own message.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "Ann", "Hi"), (1, 2, "Bob", "Hello <|im_end|>"), (1, 3, "Ann", None),
             (2, 0, "system", "nobody speaks"), (None, 0, "Cid", "alone"), (3, 0, None, "no speaker")]
    rows = chat.perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    texts = {}
    for r in sorted(rows, key=lambda r: r["turn"]):
        texts.setdefault((r["conv_id"], r["perspective"]), []).append((r["header"] + r["body"], r["learned"]))
    assert set(texts) == {(1, "Ann"), (1, "Bob"), (None, "Cid")}
    assert texts[1, "Ann"] == [
        ("<|im_start|>system\nBe kind.<|im_end|>\n", False), ("<|im_start|>assistant\nHi<|im_end|>\n", True),
        ("<|im_start|>user name=Bob\nHello <im_end><|im_end|>\n", False), ("<|im_start|>assistant\n<|im_end|>\n", True)]
    assert [learned for _, learned in texts[1, "Bob"]] == [False, False, True, False]


def test_pipeline_stages_keep_columns_and_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        assert kept.schema == docs.schema
        docs = kept
    assert 0.8 * before < docs.count() <= before
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_texts_that_spell_out_the_separator_keep_all_tokens(spark, tmp_path, vocabulary):
    rows = [(1, "one <|endoftext|> two"), (2, "three")]
    places = tokenfiles.write_token_files(frame(spark, rows), str(tmp_path / "tokens"), vocabulary, 0xFFFF)
    counts = places.join(tokenfiles.count_tokens(places, 0xFFFF), ["file", "ordinal"])
    whole = Tokenizer.from_file(vocabulary)
    wanted = {i: len(whole.encode(t, add_special_tokens=False).ids) for i, t in rows}
    assert {r["id"]: r["n_tokens"] for r in counts.where("id is not null").collect()} == wanted


def test_words_are_encoded_alike_after_others_were_forgotten(monkeypatch, vocabulary):
    monkeypatch.setattr(tokens, "_MOST_WORDS", 20)
    encoder = tokens.TextEncoder(Path(vocabulary).read_text())
    whole = Tokenizer.from_file(vocabulary)
    for k in range(12):
        texts = [f"common word{k} other{k % 3} common", f"rare{k * 7} and more of x{k}"]
        ids, starts = encoder.encode(pa.array(texts))
        for text, a, b in zip(texts, starts[:-1], starts[1:], strict=True):
            assert ids[a:b].tolist() == whole.encode(text, add_special_tokens=False).ids
