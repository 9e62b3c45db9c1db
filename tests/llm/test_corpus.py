"""Corpus operators against brute-force versions and exact round trips on small made-up documents."""

import hashlib
import os
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pedalspark.llm import (
    components,
    fingerprints,
    line_dedup,
    mixing,
    near_dedup,
    packing,
    quality,
    substring_dedup,
    token_counts,
    tokens,
)

DOCUMENT = "doc_id long, text string, lang string, source string, count long"


def prose(seed: int, words: int, line: int = 12) -> str:
    """Invented words, ``line`` of them on a line."""
    random = np.random.default_rng(seed)
    parts = ["ka", "lo", "mi", "ter", "sun", "dor", "e", "vil", "pa", "ro"]
    found = ["".join(random.choice(parts, random.integers(1, 5))) for _ in range(words)]
    return "\n".join(" ".join(found[i : i + line]) + "." for i in range(0, words, line))


def edited(text: str, every: int) -> str:
    """``text`` with every n-th word replaced."""
    words = text.split(" ")
    return " ".join("changed" + str(i) if i % every == every - 1 else w for i, w in enumerate(words))


BASE, OTHER = prose(1, 120), prose(2, 90)
#: Odd rows: null, empty and blank texts, one word, copies, near copies, one very long text and a word
#: without end; null ids, languages and sources. ``count`` clashes with a column that operators make.
ROWS = [
    (1, BASE, "en", "a", 1), (2, BASE, "en", "b", 1), (3, edited(BASE, 40), "en", None, None),
    (4, OTHER, None, "a", 2), (5, None, "en", "a", 3), (6, "", None, None, None), (7, " \n\t ", "de", "a", 0),
    (8, "word", "de", "b", 0), (9, "word", "de", "b", 0), (10, "x" * 30_000, "de", "b", 5),
    (11, prose(3, 9_000), "fr", "c", 5), (12, OTHER + "\n" + prose(4, 60), "fr", "c", 5),
    (13, "a<|endoftext|>b   é中 🙂 1234", "fr", "c", 5), (None, prose(5, 40), "fr", "c", 5),
]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(ROWS, DOCUMENT).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENT)


def texts() -> dict:
    return {row[0]: row[1] or "" for row in ROWS}


def file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_encoders_follow_their_own_library():
    own = Tokenizer.from_file(file("byte_bpe_50k.json"))
    samples = [row[1] or "" for row in ROWS] + ["'s 'S  \n\n a\r\n1,234.5 ...", "<|endoftext|><|endof"]
    expected = [own.encode(text, add_special_tokens=False).ids for text in samples]
    assert tokens.load_encoder(file("byte_bpe_50k.json"))(samples) == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_split_texts_encode_like_whole_ones(name):
    encode, model = tokens.load_encoder(file(name)), name.endswith(".model")
    for text in (BASE, "one  two\n three é four 中文 five", "x" * 500):
        pieces = tokens.split_long(text, 40, model)
        assert [i for ids in encode(pieces) for i in ids] == encode([text])[0]


def test_token_counts(documents, nothing):
    encode = tokens.load_encoder(tokens.default_tokenizer())
    rows = token_counts.count_tokens(documents).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in rows} == {
        k: (len(t.encode()), n := len(encode([t])[0]), n > 1024) for k, t in texts().items()
    }
    assert token_counts.count_tokens(nothing).count() == 0


def test_packing_is_an_exact_round_trip(documents, nothing):
    encode = tokens.load_encoder(tokens.default_tokenizer())
    pieces = packing.pack_documents(documents, ranges=3).toPandas()
    for doc_id, text in texts().items():
        own = pieces[pieces.doc_id.isna() if doc_id is None else pieces.doc_id == doc_id].sort_values("start")
        ids = np.array([*encode([text])[0], 0], "<u4")
        assert own.length.sum() == len(ids) == own.doc_tokens.iloc[0]
        assert list(own.start) == [0, *own.length.cumsum()[:-1]]
        for start, length, crc in zip(own.start, own.length, own.ids_crc32, strict=True):
            assert zlib.crc32(ids[start : start + length].tobytes()) == crc
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        size = own.length.sum()
        assert list(own.offset) == [0, *own.length.cumsum()[:-1]]
        assert size <= 1024 and size & size - 1 == 0
    assert packing.pack_documents(nothing).count() == 0


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3)])
def test_hilbert_neighbours_touch(dimensions, bits):
    axes = np.meshgrid(*[np.arange(1 << bits)] * dimensions)
    cells = np.stack(axes, -1).reshape(-1, dimensions)
    places = packing.hilbert_position(cells, bits)
    assert sorted(places) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(1) == 1).all()


def test_budgets_go_to_siblings_before_other_families(spark):
    leaves = spark.createDataFrame(
        [("a", "x", 100), ("a", "y", 1000), ("b", "z", 50), ("b", "w", 1000), ("c", "v", 10)],
        "family string, leaf string, tokens long",
    )
    weights = {"family": {"a": 1, "b": 3, "c": 0}}
    found = mixing.leaf_budgets(leaves, ["family", "leaf"], weights, total=1000, epochs=1).collect()
    # b gets 750: z runs full at 50 and w takes its rest. a gets 250: x runs full at 100, y takes 150.
    assert {r.leaf: round(r.budget) for r in found} == {"x": 100, "y": 150, "z": 50, "w": 700}
    found = mixing.leaf_budgets(leaves, ["family", "leaf"], weights, total=1700, epochs=1).collect()
    # b can't take its 1,275, so a gets what b leaves.
    assert {r.leaf: round(r.budget) for r in found} == {"x": 100, "y": 550, "z": 50, "w": 1000}


def test_mixture_meets_its_weights(spark, nothing):
    rows = [(i, prose(i, 30), "en" if i % 4 else "de", "a", 0) for i in range(400)]
    documents = spark.createDataFrame(rows, DOCUMENT)
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    weights = {"lang": {"en": 0.5, "de": 0.5}}
    mixed = mixing.mix_documents(documents, levels, weights, epochs=2)
    assert mixed.columns == [*documents.columns, "epoch"]
    sizes = mixed.withColumn("n", token_counts.token_count(F.col("text"))).groupBy("lang").agg(F.sum("n"))
    total = token_counts.count_tokens(documents).agg(F.sum("n_tokens")).first()[0]
    assert {k: round(v / total, 1) for k, v in sizes.collect()} == {"de": 0.5, "en": 0.5}
    assert mixed.filter("lang = 'de' AND epoch = 1").count() == 100
    again = mixing.mix_documents(documents.repartition(5), levels, weights, epochs=2)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, mixed.collect()))
    assert mixing.mix_documents(nothing, levels, weights).count() == 0


def test_mixture_takes_odd_rows(documents):
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    clash = documents.withColumn("epoch", F.lit("x"))
    assert mixing.mix_documents(clash, levels, {}).columns == [*clash.columns, "epoch_"]


def test_fingerprints(documents, nothing):
    rows = {r.doc_id: r for r in fingerprints.fingerprint_documents(documents).collect()}
    order = sorted(texts().items(), key=lambda pair: (pair[0] is not None, pair[0] or 0))
    for (doc_id, text), (_, following) in zip(order, order[1:] + order[:1], strict=True):
        quarter = len(text) // 4
        changed = text[: len(text) - quarter] + following[:quarter]
        assert rows[doc_id].n_chars == len(text)
        assert rows[doc_id].edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        assert rows[doc_id].fingerprint == fingerprints.fingerprint(text.encode())
        assert rows[doc_id].edited_fingerprint == fingerprints.fingerprint(changed.encode())
    assert rows[1].fingerprint == rows[2].fingerprint and rows[1].near_next == 1
    assert rows[4].near_edited > 0.5 > rows[4].near_next
    assert fingerprints.fingerprint_documents(nothing).count() == 0


def test_chunks_resist_insertions():
    raw = prose(6, 300).encode()
    ends = substring_dedup.chunk_ends(raw)
    assert ends[-1] == len(raw) and all(b - a >= 16 for a, b in zip([0, *ends], ends[:-1], strict=False))
    shifted = {end - 7 for end in substring_dedup.chunk_ends(b"changed" + raw)}
    assert len(shifted & set(ends)) >= 0.9 * len(ends)
    assert substring_dedup.chunk_ends(b"") == [] and substring_dedup.chunk_ends(b"z" * 3000)[-1] == 3000


def test_shared_passages(documents, nothing):
    spans = substring_dedup.shared_passages(documents).collect()
    found = {r.doc_id for r in spans}
    assert found == {2, 3, 12}
    for span in spans:
        own = texts()[span.doc_id].encode()[span.start : span.start + span.length]
        assert any(own in texts()[first].encode() for first in span.first_doc_ids)
    cut = substring_dedup.without_spans(documents, substring_dedup.shared_passages(documents))
    assert cut.columns == documents.columns and cut.count() == len(ROWS)
    left = {r.doc_id: r.text for r in cut.collect()}
    assert left[2] == "" and left[4] == OTHER and left[12].endswith(prose(4, 60)[-300:])
    assert substring_dedup.shared_passages(nothing).count() == 0


def shingles(text: str | None, size: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    size = min(size, len(words))
    return frozenset(tuple(words[i : i + size]) for i in range(len(words) - size + 1)) if words else frozenset()


def test_near_duplicates_against_all_pairs(spark):
    rows = [(i, None if i == 70 else prose(i // 6, 60 + i % 3), "en", "a", 0) for i in range(80)]
    rows = [(i, edited(t, 20 + i % 5 * 9) if t and i % 6 else t, *rest) for i, t, *rest in rows]
    sets = {row[0]: shingles(row[1], 2) for row in rows}
    group = {k: k for k in sets}
    linked = [
        (a, b) for a, b in combinations(sets, 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    for _ in rows:
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
    assert len(linked) > 20
    found = near_dedup.group_near_duplicates(spark.createDataFrame(rows, DOCUMENT), words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        k: (len(sets[k]), group[k], group[k] == k) for k in sets
    }


def test_near_duplicates_take_odd_rows(documents, nothing):
    kept = near_dedup.without_near_duplicates(documents)
    assert kept.columns == documents.columns
    ids = {r.doc_id for r in kept.collect()}
    assert 1 in ids and 2 not in ids and {5, 6, 7, 8} <= ids and 9 not in ids
    assert near_dedup.group_near_duplicates(nothing).count() == 0


def test_one_row_of_a_repeated_id_stays(spark):
    rows = [(1, prose(1, 60)), (1, prose(1, 60)), (2, prose(1, 60)), (3, prose(3, 60)), (3, prose(4, 60)), (4, None), (4, None)]
    rows += [(None, prose(5, 60)), (None, prose(5, 60)), (None, prose(6, 60)), (None, None), (5, prose(7, 60))]
    documents = spark.createDataFrame([(*row, {"crawl": "a"}) for row in rows], "doc_id long, text string, shared_id map<string, string>")
    kept = near_dedup.without_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(((r.doc_id or 0, r.text or "") for r in kept.collect())) == sorted([
        (0, ""), (0, prose(5, 60)), (0, prose(6, 60)), (1, prose(1, 60)), (3, min(prose(3, 60), prose(4, 60))), (4, ""), (5, prose(7, 60)),
    ])


def test_last_comparison_leaves_out_clear_misses(spark):
    base = prose(3, 400)
    texts = [base, base + " " + prose(4, 30), base + " " + prose(5, 500), prose(6, 400)]
    rows = [(i, text, "en", "a", 0) for i, text in enumerate(texts)]
    sketches = near_dedup.sketch_documents(spark.createDataFrame(rows, DOCUMENT), 2)
    sketches = sketches.withColumn("marks", near_dedup._marks(sketches.registers))
    placed = spark.createDataFrame([(7, i, i, 0) for i in range(4)], "bucket long, doc_id long, component long, main long")
    assert near_dedup._apart(placed, sketches, 0.8).collect() == [(1, 0)]


def test_registers_merge_and_estimate():
    one, other = (near_dedup.shingle_codes(prose(7, 2000) + extra, 1) for extra in ("", " " + prose(8, 900)))
    both = np.union1d(one, other)
    sketches = [near_dedup.sketch(codes) for codes in (one, other, both)]
    assert (np.maximum(sketches[0], sketches[1]) == sketches[2]).all()
    true = len(np.intersect1d(one, other)) / len(both)
    sizes = [np.array([len(one)]), np.array([len(other)])]
    assert abs(near_dedup.estimated_similarity(sketches[0][None], sketches[1][None], *sizes)[0] - true) < 0.1


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "x long, y long")
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_repeated_lines_against_all_pairs(spark, nothing):
    lines = [prose(i // 5, 60, 60) for i in range(40)]
    lines = [edited(line, 25 + i % 4 * 14) if i % 5 else line for i, line in enumerate(lines)]
    rows = [(i, "\n".join(lines[i * 4 : i * 4 + 4] + ["too short"]), "en", "a", 0) for i in range(10)]
    placed = [((i // 4, i % 4), shingles(line, 5)) for i, line in enumerate(lines)]
    expected = {
        at for n, (at, own) in enumerate(placed)
        if any(100 * len(own & before) >= 80 * len(own | before) for _, before in placed[:n])
    }
    assert 5 < len(expected) < 30
    expected |= {(i, 4) for i in range(1, 10)}
    documents = spark.createDataFrame(rows, DOCUMENT)
    assert {tuple(r) for r in line_dedup.repeated_lines(documents).collect()} == expected
    assert line_dedup.repeated_lines(nothing).count() == 0


def test_short_lines_repeat_equal_lines_only(spark):
    rows = [(1, "Read more\n\nShare this page"), (2, "read  more\nShare this\n \nRead more now"), (3, "Share this\n")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {tuple(r) for r in line_dedup.repeated_lines(documents).collect()} == {(2, 0), (3, 0)}
    left = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(documents).collect()}
    assert left == {1: rows[0][1], 2: "Share this\n \nRead more now"}


def test_many_variants_of_one_line(spark):
    passage = prose(1, 40, 40)
    lines = [edited(passage, 3 + i % 36) for i in range(40)]
    lines += [f"{prose(100 + i, 12, 12)} {passage}" for i in range(30)]
    sets = [shingles(line, 5) for line in lines]
    expected = {
        (i, 0)
        for i, found in enumerate(sets)
        if any(100 * len(found & other) >= 80 * len(found | other) for other in sets[:i])
    }
    documents = spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string")
    assert 0 < len(expected) < len(lines)
    assert {tuple(r) for r in line_dedup.repeated_lines(documents).collect()} == expected


def test_lines_are_picked_where_their_documents_arrive(spark):
    # Made-up documents; two rows share an id, and one of them has fewer lines.
    documents = spark.createDataFrame([(1, "a\nb\nc"), (1, "d"), (2, None), (3, "e\n\nf"), (4, "g")], "doc_id long, text string")
    at = "struct<doc_id: long, line: int>"
    pairs = spark.createDataFrame([((1, 0), (3, 2)), ((1, 0), (2, 0))], f"first {at}, later {at}")
    common = spark.createDataFrame([((1, 0),), ((1, 2),), ((1, 2),), ((3, 1),)], f"at {at}")
    needed = line_dedup._needed(pairs, common).localCheckpoint()
    contents = line_dedup._contents(documents, needed)
    assert sorted((*r["at"], r.paired, r.common, r.content) for r in contents.collect()) == [
        (1, 0, True, True, "a"), (1, 0, True, True, "d"), (1, 2, False, True, "c"), (3, 1, False, True, ""), (3, 2, True, False, "f"),
    ]
    # Only whole documents are joined, not their lines once more.
    assert contents._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


def test_documents_without_repeated_lines(documents):
    shorter = line_dedup.without_repeated_lines(documents)
    assert shorter.columns == documents.columns
    left = {r.doc_id: r.text for r in shorter.collect()}
    assert set(left) == set(texts()) - {2, 9}
    assert left[12] == prose(4, 60) and left[1] == BASE and left[5] is None and left[8] == "word"


def measured(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    twice = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(twice)


def test_quality_figures_against_their_definitions(documents, nothing):
    rows = {r.doc_id: tuple(r)[1:6] for r in quality.judge_documents(documents).collect()}
    for doc_id in set(texts()) - {11}:
        assert rows[doc_id] == measured(texts()[doc_id])
    repeated = "a b c d e f g h " * 2 + "# x\n\x1fy z\n\x1fy z\n"
    assert quality.measure_text(repeated)[:5] == measured(repeated)
    assert quality.judge_documents(nothing).count() == 0
    assert quality.keep_good_documents(nothing).count() == 0


def test_quality_agrees_with_labels(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet").withColumnRenamed("quality", "label")
    judged = quality.judge_documents(documents).join(labels, "doc_id").filter("NOT base_failed")
    share = judged.groupBy("label").agg(F.avg(F.col("kept").cast("int")).alias("kept"))
    assert {r.label: r.kept for r in share.collect()}.items() >= {1: 1.0, 0: 0.0}.items()
    kept = quality.keep_good_documents(documents)
    assert kept.columns == documents.columns
    assert kept.join(labels, "doc_id").filter("label = 0").count() == 0


def test_clean_texts_without_spaces_between_words_stay(spark, small_dir):
    """The Chinese, Japanese and Thai sentences are made up for the test; some German ones stand among them."""
    sentences = {"zh": "今天天气很好我们去公园散步。", "ja": "今日は天気がいいので公園を散歩します。", "th": "วันนี้อากาศดีเราไปเดินเล่นที่สวน "}
    rows = [(-1 - i, " ".join(f"{s}{i}{k}" for k in range(30))) for i, s in enumerate(sentences.values())]
    rows.append((-9, "今天" + " ".join(["# $ %"] * 40)))
    known = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    judged = quality.judge_documents(known.unionByName(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {r.doc_id: r.kept for r in judged.filter("doc_id < 0").collect()} == {-1: True, -2: True, -3: True, -9: False}
