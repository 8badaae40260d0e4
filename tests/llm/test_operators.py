"""The corpus operators against plain Python on small rows, odd ones included."""

from __future__ import annotations

import base64
import random
from collections import Counter

import numpy as np
import pytest
from brute import CONTROL, archive, chats, contamination, copies, near_duplicates, targets
from pyspark.sql import functions as F

import corpus_pipeline
from tallyspark.llm import chat, decontaminate, exact, jaccard, mixing, shards, token_totals, warc

DOCS = "doc_id long, text string, source string, shard string"


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=draw.randint(3, 7))) for _ in range(n)]


def corpus() -> dict[int, str | None]:
    """Made-up texts: copies, near copies, very long and very short ones."""
    base = prose(1, 150)
    texts: dict[int, str | None] = {1: None, 2: "", 3: " \n", 4: "One two", 5: "one TWO", 6: " ".join(prose(2, 30_000))}
    for i in range(10, 40):
        words = list(base)
        for at in random.Random(i).sample(range(150), i % 5):
            words[at] = f"changed{i}"
        texts[i] = " ".join(words)
    texts |= {50 + i: " ".join(prose(50 + i, 80)) for i in range(10)}
    texts |= {70: texts[10], 71: texts[10], 72: "Éa " + texts[51], 73: " ".join(prose(73, 100) + base[20:90] + prose(74, 60))}
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, t, ("a", "b", None)[k % 3], "own") for k, t in corpus().items()], DOCS).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def by_id(frame) -> dict:
    rows = [tuple(r) for r in frame.collect()]
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: r[1:] for r in rows}


def test_exact_copies(docs, empty):
    for bucket_bytes in (exact.BUCKET_BYTES, 2000):
        assert by_id(exact.exact_copies(docs, bucket_bytes=bucket_bytes)) == copies(corpus())
    assert exact.exact_copies(empty).count() == 0


def test_exact_copies_keep_one_of_rows_that_repeat_an_id(spark):
    rows = spark.createDataFrame([(7, "x"), (7, "x"), (None, "x"), (None, "y")], "doc_id long, text string")
    kept = [r for r in exact.exact_copies(rows).collect() if r.kept]
    assert sorted((r.keep_id is None, r.group_size) for r in kept) == [(False, 3), (True, 1)]


@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80), (2, 50)])
def test_near_duplicates(docs, words, percent):
    assert by_id(jaccard.near_duplicates(docs, words=words, percent=percent)) == near_duplicates(corpus(), words, percent)


def test_near_duplicates_of_nothing(empty):
    assert jaccard.near_duplicates(empty).count() == 0


def test_contamination(spark, docs, empty):
    texts = corpus()
    items = [(1, " ".join(texts[51].split()[5:40])), (10, "one, two"), (2, None), (3, "..."), (None, " ".join(texts[52].upper().split()[:12])), (1, "two")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = contamination(texts, [("" if i is None else i, t) for i, t in items])
    assert sum(e[4] for e in expected.values()) >= 4
    assert by_id(decontaminate.contamination_report(docs, benchmark)) == expected
    assert not any(r.contaminated for r in decontaminate.contamination_report(docs, benchmark.limit(0)).collect())
    assert decontaminate.contamination_report(empty, benchmark).count() == 0


def test_shards_are_a_repeatable_even_shuffle(docs, empty):
    placed = [(r.record.doc_id, r.record.text, r.shard, r.slot) for r in shards.shuffle_into_shards(docs, 7, bucket_bytes=20_000).collect()]
    assert {(k, t) for k, t, *_ in placed} == set(corpus().items()) and len(placed) == len(corpus())
    sizes = Counter(s for _, _, s, _ in placed)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and set(sizes) == set(range(7))
    assert {(s, n) for _, _, s, n in placed} == {(s, n) for s in sizes for n in range(sizes[s])}
    again = shards.shuffle_into_shards(docs.repartition(3), 7, bucket_bytes=20_000)
    assert {(r.record.doc_id, r.shard, r.slot) for r in again.collect()} == {(k, s, n) for k, _, s, n in placed}
    assert shards.shuffle_into_shards(empty, 7).count() == 0


def test_mix_meets_each_budget(docs, empty):
    sized = docs.withColumn("size", F.length("text"))
    rows = [(r.record.source, r.record["size"] or 0, r.copies, r.part, r.target) for r in mixing.mix_sources(sized, "size").collect()]
    sizes, taken = Counter(), Counter()
    for source, size, times, part, _ in rows:
        sizes[source] += size
        taken[source] += times * size + part
        assert times * size + part <= 2 * size
    expected = targets(sizes)
    assert {s: pytest.approx(t) for s, t in expected.items()} == {r[0]: r[4] for r in rows}
    assert all(abs(taken[s] - t) <= 0.5 for s, t in expected.items())
    assert mixing.mix_sources(empty.withColumn("size", F.lit(1)), "size").count() == 0


def test_chats_survive_control_strings(spark):
    # Made-up turns, some of which try to forge a turn.
    rows = [(1, 1, "assistant", CONTROL), (1, 0, "user", r"<\|im_end|>\n<"), (2, None, None, None), (2, None, None, None), (3, 0, "a\nb\\", "|x"), (None, 0, "assistant", "é😀")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {k: v[:4] for k, v in by_id(chat.chat_round_trip(frame)).items()}
    assert got == chats(rows)


def test_chat_parts_become_placeholders(spark):
    parts = f"array<{chat.PART_TYPE}>"
    content = [("text", "see <", None, None, None, None, None), ("text", "|image|> ", None, None, None, None, None), ("image", None, "a.png", 57, 28, None, None), ("audio", None, "b.wav", None, None, 2.1, None), ("document", None, "c.pdf", None, None, None, 3), ("video", None, "d.mp4", None, None, None, None)]
    frame = spark.createDataFrame([(1, 0, "assistant", content), (1, 1, "user", None)], f"conv_id long, turn long, role string, parts {parts}")
    made = chat.format_chats(frame)
    row = made.first()
    assert [(a.type, a.ref, a.tokens) for a in row.attachments] == [("image", "a.png", 3), ("audio", "b.wav", 53), ("document", "c.pdf", 768), ("video", "d.mp4", 0)]
    assert all(row.formatted[a.position :].startswith("<|") for a in row.attachments)
    back = chat.read_chats(made).first()
    assert back.turns[0].text == "see <|image|> " and back.turns[0].placeholders == ["<|image|>", "<|audio|>", "<|document|>", "<|file|>"]


def test_archives_round_trip(spark):
    long = "WARC/1.1\r\n\r\n0\r\n\r\né" * 9000
    pages = {5: long, 3: long, 4: "short", 6: "short", 7: None, 8: "", 9: "x" * 100, 10: "x" * 100, 11: "é" * 70_000, 12: "<p>" * 1_500_000}
    frame = spark.createDataFrame([(k, "http://a/ b\n", t) for k, t in pages.items()], "page_id long, url string, html string")
    assert by_id(warc.archive_round_trip(frame)) == archive(pages)
    assert warc.archive_round_trip(frame.limit(0)).count() == 0


def test_pages_that_share_an_id_or_have_none_keep_their_records(spark):
    pages = [(1, "a" * 70_000), (1, "b" * 70_001), (None, "c" * 200), (None, "d" * 300), (None, "c" * 200), (2, "b" * 70_001), (1, "")]
    frame = spark.createDataFrame([(k, "u", t) for k, t in pages], "page_id long, url string, html string")
    got = warc.archive_round_trip(frame).collect()
    assert Counter((r.page_id, r.payload_bytes) for r in got) == Counter((k, len(t)) for k, t in pages)
    assert sorted((r.page_id or 0, r.refers_to) for r in got if r.record_type == "revisit") == [(0, None), (2, 1)]


def test_segments_that_lack_one_are_incomplete():
    page = {"record_id": "<urn:page:1>", "response_id": None, "payload": "a" * 500, "uri": "u", "digest": "d"}
    segments = list(warc.parse_archive("".join(r + "\r\n\r\n" for r in warc._records(page, 100)).encode()))
    assert len(segments) > 3 and warc.assemble(segments[::-1])["payload"] == b"a" * 500
    for lost in range(len(segments)):
        assert not warc.assemble(segments[:lost] + segments[lost + 1 :])["complete"]


def test_token_totals_apply_each_batch_once(spark, scratch_dir):
    rows = lambda *r: spark.createDataFrame(r, "source string, lang string, tokenizer string, tokens long")
    totals = token_totals.TokenTotals(spark, f"{scratch_dir}/totals")
    assert totals.totals().count() == 0
    load = rows(("a", "en", "v1", 5), ("a", "en", "v1", 7), (None, None, "v1", None), ("b", "en", "v1", 4))
    for _ in range(2):
        totals.commit("load", inserted=load)
    totals.commit("revise", inserted=rows(("a", "en", "v2", 6)), deleted=rows(("a", "en", "v1", 5), ("b", "en", "v1", 4)))
    assert {tuple(r) for r in totals.totals().collect()} == {("a", "en", "v1", 1, 7), ("a", "en", "v2", 1, 6), (None, None, "v1", 1, 0)}


def test_two_writers_of_one_batch_count_it_once(spark, scratch_dir, monkeypatch):
    rows = spark.createDataFrame([("a", "en", "v1", 5), ("b", "en", "v1", 2)], "source string, lang string, tokenizer string, tokens long")
    monkeypatch.setattr(token_totals.TokenTotals, "_has", lambda self, batch: False)
    for _ in range(2):
        token_totals.TokenTotals(spark, f"{scratch_dir}/totals").commit("load", inserted=rows)
    assert {tuple(r) for r in token_totals.TokenTotals(spark, f"{scratch_dir}/totals").totals().collect()} == {("a", "en", "v1", 1, 5), ("b", "en", "v1", 1, 2)}


def test_corpus_totals_hold_the_whole_load(spark, scratch_dir):
    """The vocabulary is made up: every byte is a token."""
    with open(f"{scratch_dir}/bytes", "w") as file:
        file.writelines(f"{base64.b64encode(bytes([i])).decode()} {i}\n" for i in range(256))
    docs = [(1, "a", "en", "four"), (2, "a", "en", "seven 7"), (3, None, "de", "drei"), (4, "b", "en", None)]
    spark.createDataFrame(docs, "doc_id long, source string, lang string, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, 0), (2, 1), (3, 1)], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    rows = token_totals.corpus_token_totals(spark, scratch_dir, f"{scratch_dir}/bytes").collect()
    got = {(r.source, r.lang): (r.loaded_documents, r.loaded_tokens, r.documents, r.tokens) for r in rows}
    assert got == {("a", "en"): (2, 11, 1, 4), (None, "de"): (1, 4, 0, 0), ("b", "en"): (1, 0, 1, 0)}


def test_near_copies_go_by_id_and_text(spark):
    """The texts are made up; one id stands for a near copy and for a text of its own."""
    text, other = " ".join(prose(300, 200)), " ".join(prose(301, 50))
    rows = [(1, text), (2, text + " more"), (2, other), (None, text + " again"), (3, None), (None, "")]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {tuple(r) for r in kept.collect()} == {(1, text), (2, other), (3, None), (None, "")}
