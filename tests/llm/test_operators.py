"""Corpus operators against brute force on small made-up texts with nulls, copies, ties and odd characters."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from filmgrid.llm import (
    components, decontamination, exact_dedup, language_model, license_scan, line_dedup, mixing, personal_data,
    quality, similar_documents, token_files,
)

LONG = " ".join(f"w{i}" for i in range(300))
#: Made up for the tests.  Row 8 repeats row 7 in every column.
ROWS = [
    (0, "The quick brown fox jumps over the lazy dog\nshared line of text\nend", "a"),
    (1, "other start\n  Shared LINE of text \nend", "a"),
    (2, None, "b"),
    (3, "", None),
    (4, LONG, "b"),
    (5, LONG + " tail", "b"),
    (6, "the  quick\tbrown fox jumps over the lazy dog\nshared line of text\nend", "a"),
    (7, "mail a.b@c.example or 10.0.0.7 under the MIT License é", "c"),
    (7, "mail a.b@c.example or 10.0.0.7 under the MIT License é", "c"),
    (9, "short", "c"),
    (10, LONG.replace("w150 ", "x ", 1), "a"),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(*row, "clash", 1) for row in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string, n_words int").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_exact_copies(docs, empty):
    found = exact_dedup.find_copies(docs).collect()
    texts = defaultdict(list)
    for i, text, _ in ROWS:
        texts[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    want = Counter((i, min(ids), len(ids)) for ids in texts.values() for i in ids)
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in found) == want
    assert sum(r.kept for r in found) == len(texts)
    assert exact_dedup.find_copies(empty).count() == 0


def test_repeated_lines_frequent_or_not(docs, empty):
    lines = defaultdict(set)
    for i, text, _ in ROWS:
        for line in (text or "").split("\n"):
            lines[line.strip().lower()].add(i)
    want = Counter()
    for i, text, _ in ROWS:
        own = (text or "").split("\n")
        kept = [x for x in own if len(x.strip()) < 10 or min(lines[x.strip().lower()]) == i]
        want[(i, "\n".join(kept), len(own), len(own) - len(kept))] += 1
    assert Counter(tuple(r) for r in line_dedup.drop_repeated_lines(docs).collect()) == want
    sharded = line_dedup.drop_repeated_lines(docs, lines_per_shard=2, frequent_lines=1)
    assert Counter(tuple(r) for r in sharded.collect()) == want
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_line_index_finds_its_lines_alone():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 5000, dtype=np.uint64)
    index = line_dedup.LineIndex.build(keys[:4000], np.ones(4000, np.int32), np.arange(4000))
    assert (index.owner(keys) == np.where(np.arange(5000) < 4000, np.arange(5000), -1)).all()


def test_copies_in_many_runs_and_parts(spark):
    """One text in a third of all rows, over many partitions, and rows without an id."""
    rows = [(i, "one text that many rows share" if i % 3 == 0 else f"text number {i} of its own") for i in range(1, 600)]
    rows += [(None, "one text that many rows share"), (None, "nobody's text of its own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(70)
    copies = exact_dedup.find_copies(docs).collect()
    assert len(copies) == len(rows) and sum(r.kept for r in copies) == 402
    assert {(r.keep_id, r.group_size) for r in copies if r.doc_id and r.doc_id % 3 == 0} == {(3, 200)}
    groups = similar_documents.similar_groups(docs).collect()
    assert {r.component_id for r in groups if r.doc_id and r.doc_id % 3 == 0} == {3}
    assert Counter(r.component_id for r in groups if r.doc_id is None) == {3: 1, None: 1}


def test_similar_groups_equal_all_pairs(spark):
    """Random texts, each changed a little several times over, against the comparison of all pairs."""
    random, rows = np.random.default_rng(9), []
    for _ in range(25):
        words = [f"w{x}" for x in random.integers(0, 500, random.integers(1, 120))]
        for _ in range(6):
            words = list(words)
            words[random.integers(0, len(words))] = f"v{random.integers(0, 500)}"
            rows.append((len(rows), " ".join(words)))
    def shingles(text):
        words = text.split()
        return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))}
    sets, root = [shingles(t) for _, t in rows], list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    found = similar_documents.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), root[i]) for i, _ in rows}


def test_similar_groups(docs, empty):
    groups = {r.doc_id: r.component_id for r in similar_documents.similar_groups(docs).collect()}
    assert groups == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 0, 7: 7, 9: 9, 10: 4}
    assert similar_documents.similar_groups(empty).count() == 0


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_always_share_a_key(percent):
    """Sets right at the threshold, of all sizes, whatever they differ in."""
    random = np.random.default_rng(5)
    for _ in range(300):
        union = int(random.integers(2, 400))
        shingles = np.sort(random.integers(0, 2**63, union).astype(np.uint64))
        apart = random.permutation(union)[: union * (100 - percent) // 100]
        left = np.delete(shingles, apart[: int(random.integers(0, len(apart) + 1))])
        right = np.setdiff1d(shingles, np.setdiff1d(shingles[apart], np.setdiff1d(shingles, left)))
        sets, first = np.concatenate([left, right]), np.array([0, len(left), len(left) + len(right)])
        keys, lower = [set(), set()], 0
        for band, limit in enumerate(similar_documents.band_limits(percent, union)):
            sizes = np.diff(first)
            fits = np.flatnonzero((sizes <= limit) & (sizes * 100 >= (lower + 1) * percent))
            for key, text in zip(*similar_documents.band_keys(sets, first, fits, limit, percent, band), strict=True):
                keys[text].add(int(key))
            lower = limit
        assert np.array_equal(left, right) or keys[0] & keys[1], (len(left), len(right))


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (None, 3)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 120)}


def test_passages(spark, docs):
    items = [(1, "BROWN fox, jumps over the lazy dog"), (2, " ".join(f"w{i}" for i in range(5, 18))), (3, None), (4, "absent words")]
    found = decontamination.find_passages(docs, spark.createDataFrame(items, "item_id long, text string"))
    hits = {r.doc_id: (r.n_hit, r["items"]) for r in found.collect() if r.n_hit}
    assert hits == {0: (7, ["1"]), 6: (7, ["1"]), 4: (13, ["2"]), 5: (13, ["2"]), 10: (13, ["2"])}
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_passages(docs, nothing).where("n_hit > 0").count() == 0


def test_mix_meets_its_targets(docs, empty):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == len(ROWS) and all(0 <= r.taken <= 3 * r["size"] for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source_size] += r.taken
        target[r.source_size] = r.target
    assert all(taken[k] == round(target[k]) for k in target)
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert mixing.mix_sources(empty).count() == 0


def test_bad_documents_spread_over_the_cells(spark):
    keys = spark.range(20_000).select(F.pow(mixing.uniform(F.col("id"), 1), F.lit(10)).alias("key"))
    largest = keys.groupBy(mixing.cell_of(F.col("key"))).count().agg(F.max("count")).first()[0]
    assert largest < 20_000 * 30 / mixing.CELLS


def test_licences(docs):
    found = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    assert found[7].named == ["mit"] and found[7].named_at == [12] and found[7].noticed == ["mit"]
    assert not any(r.named for i, r in found.items() if i != 7)


def test_every_licence_of_a_document_is_found(spark):
    text = ". ".join(wording for _, _, wording in license_scan.NOTICES)
    found = license_scan.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert found.noticed == sorted({label for label, _, _ in license_scan.NOTICES})


def test_personal_data_and_redaction(docs):
    found = personal_data.find_personal_data(docs).join(docs, "doc_id").where("doc_id = 7")
    row = found.select("entities", personal_data.redact(F.col("text"), F.col("entities")).alias("clean")).first()
    assert [tuple(s) for s in row.entities] == [(5, 18, "email"), (22, 30, "ip")]
    assert row.clean == "mail [EMAIL] or [IP] under the MIT License é"


def marked_terms(spark, rows):
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = dict(rows)
    return {texts[r.doc_id][s.start : s.end] for r in found.where("size(terms) > 0").collect() for s in r.terms}


def filler(seed, words=40):
    """Made-up words, different for each seed."""
    return " ".join("".join(chr(97 + x) for x in np.random.default_rng(seed * 1000 + i).integers(0, 26, 7)) for i in range(words))


def test_a_name_that_returns_with_its_address_reveals_it(spark):
    # Made-up texts: "garden" stands near one address only, but in many texts without any.
    rows = [(i, f"Quillon in the garden {filler(i)} ann@mail.example") for i in range(4)]
    rows += [(i, f"the garden number {i}") for i in range(10, 200)]
    assert marked_terms(spark, rows) == {"Quillon"}


def test_a_common_name_reveals_its_common_address(spark):
    # Made-up texts: "Quillon" stands in a large part of all texts, and always beside the same address.
    rows = [(i, f"Quillon in the garden {filler(i, 12)} ann@mail.example") for i in range(130)]
    rows += [(i, f"the garden number {i} {filler(i, 3)}") for i in range(200, 500)]
    assert marked_terms(spark, rows) == {"Quillon"}


def test_rare_words_beside_one_address_reveal_nobody(spark):
    # Made-up texts: each address stands among words found nowhere else, and one text has a near copy.
    rows = [(i, f"{filler(i)} user{i}@mail.example") for i in range(50)]
    rows += [(100, rows[7][1] + " more"), (101, f"{filler(200)} user9@mail.example")]
    assert marked_terms(spark, rows) == set()


def test_equal_texts_count_once_and_are_not_shuffled(spark):
    # Made-up texts; the second repeats the first, and the last has the same words in another order.
    texts = ["Garden gate, garden wall", "Garden gate, garden wall", "the gate", "", "1 2 3", "wall gate garden"]
    counts = personal_data.term_counts(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert {r.term: r.n_term for r in counts.collect()} == {"garden": 2, "gate": 3, "wall": 2, "the": 1}
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Exchange hashpartitioning\(text#", plan)


def test_repeated_rows_and_rows_without_text_or_id_keep_their_marks(spark):
    # Made-up texts: rows 0 and 1 are equal, and each text with the address names "Quillon".
    rows = [(i, f"Quillon in the garden {filler(i)} ann@mail.example garden Quillon") for i in range(4)]
    rows += [rows[0], (None, rows[1][1]), (7, None), (7, ""), (8, "Quillon@mail.example ann@mail.example")]
    rows += [(i, f"the garden number {i}") for i in range(10, 200)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    marks = Counter((r.doc_id, tuple((s.start, s.kind) for s in r.terms)) for r in found if r.terms)
    second = {i: rows[i][1].rindex("Quillon") for i in range(4)}
    kind = next(s.kind for r in found for s in r.terms)
    assert len(found) == len(rows)
    assert marks == Counter(
        (i, ((0, kind), (second[j], kind))) for i, j in [(0, 0), (0, 0), (1, 1), (None, 1), (2, 2), (3, 3)]
    )


def test_many_addresses_in_one_text(spark):
    # Made-up addresses.
    text = " ".join(f"user{i}@mail.example" for i in range(20_000))
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    found = {r.doc_id: r.entities for r in personal_data.find_personal_data(docs).collect()}
    assert len(found[1]) == 20_000 and found[1][-1].end == len(text) and found[2] == []


@pytest.mark.parametrize("bits", [1, 5, 8, 16, 17, 31])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1003)
    packed = token_files.pack(ids, bits)
    assert len(packed) == -(-1003 * bits // 8)
    assert (token_files.unpack(packed, bits, 0, 1003) == ids).all()
    assert (token_files.unpack(packed, bits, 13, 57) == ids[13:70]).all()


def test_token_files_round_trip(spark, docs, tmp_path):
    definition = token_files.load_tokenizer()
    token_files.write_tokens(docs, str(tmp_path / "tokens"), definition, block_ids=64)
    found = token_files.read_tokens(spark, str(tmp_path / "tokens")).orderBy("start").collect()
    tokenizer, start = Tokenizer.from_str(definition), 0
    for row, (i, text, _) in zip(found, ROWS, strict=True):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        assert (row.doc_id, row.start, row.tokens) == (i, start, want)
        start += len(want)


def test_pieces_tokenise_like_whole_texts():
    rng = np.random.default_rng(5)
    parts = [" ", "  ", "\n", "a", "B", "é", "1", "'s", ".", "　", " ", "<|endoftext|>", " x", "😀"]
    texts = ["".join(rng.choice(parts, rng.integers(0, 40))) for _ in range(500)]
    encoder = token_files.PieceEncoder(token_files.load_tokenizer())
    ids, counts = encoder.encode(*token_files.W.text_buffer(pa.array(texts)))
    want = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert counts.tolist() == [len(w) for w in want] and ids.tolist() == sum(want, [])


def test_quality_learns_and_scores_all(spark, docs):
    # Made-up texts: good ones vary, bad ones repeat a word.
    rows = [(i, " ".join(f"word{(i * k) % 97}" for k in range(30 + i)) if i % 2 else "spam " * (20 + i)) for i in range(80)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = texts.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    found = quality.score_documents(texts, labels, F.col("doc_id") % 5 == 0).collect()
    assert all(r.predicted == r.doc_id % 2 for r in found if r.held_out)
    unlabelled = quality.score_documents(docs, labels.where("false"), F.lit(False)).collect()
    assert len(unlabelled) == len(ROWS) and {r.score for r in unlabelled} == {0.5}


def test_language_model_adds_up_to_one(spark):
    words = ["a", "b", "c", "a b", "a b c", "b a", None, "a a b", "c b a b"]
    probes = ["", "a", "b", "c", "unseen"]
    rows = [(i, t, False) for i, t in enumerate(words * 3)] + [(100 + i, t, True) for i, t in enumerate(probes)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held boolean")
    found = {r.doc_id: r for r in language_model.score_texts(docs, F.col("held")).collect()}
    trained = Counter(w for t in words * 3 for w in [*(t or "").split(), None])
    total = sum(trained.values())
    assert len(found) == len(rows) and found[100].train_tokens == total
    assert found[104].n_known == 1 and found[104].n_tokens == 2
    want = np.log10((trained["a"] + 1) / (total + len(trained) + 1)) + np.log10((trained[None] + 1) / (total + len(trained) + 1))
    assert found[101].base_score == pytest.approx(want)
    assert 0 < sum(10 ** found[100 + i].score for i in range(5)) <= 1


def _katz(texts, order):
    """A plain backoff model: the log10 probability of a text."""
    counts = {n: Counter() for n in range(1, order + 1)}
    for text in texts:
        words = ["<s>", *text.split(), "</s>"]
        for n in counts:
            counts[n].update(tuple(words[i - n + 1 : i + 1]) for i in range(max(n - 1, 1), len(words)))
    discounts = {n: language_model.good_turing(Counter(c.values())) for n, c in counts.items()}
    tokens = sum(counts[1].values())
    follow = defaultdict(Counter)
    for n in range(2, order + 1):
        for gram, count in counts[n].items():
            follow[gram[:-1]][gram[-1]] = count

    def seen(gram):
        total = sum(follow[gram[:-1]].values()) if len(gram) > 1 else tokens
        total += len(gram) > 1 and total > 5
        count = counts[len(gram)][gram]
        return discounts[len(gram)][min(count, 6)] * count / total

    def p(gram):
        if counts[len(gram)][gram]:
            return seen(gram)
        if len(gram) == 1:
            return 1 - sum(seen(g) for g in counts[1])
        after = follow.get(gram[:-1])
        if not after:
            return p(gram[1:])
        left = 1 - sum(seen((*gram[:-1], w)) for w in after)
        return left / (1 - sum(seen((*gram[1:-1], w)) for w in after)) * p(gram[1:])

    def score(text):
        words = ["<s>", *text.split(), "</s>"]
        return sum(np.log10(p(tuple(words[max(0, i - order + 1) : i + 1]))) for i in range(1, len(words)))

    return score


@pytest.mark.parametrize("order", [2, 3])
def test_language_model_knows_rare_words(spark, order):
    """Every word counts as itself: words seen once or twice have contexts and followers of their own."""
    random = np.random.default_rng(3)
    texts = [" ".join(f"w{int(x)}" for x in random.zipf(1.5, random.integers(0, 12)) % 60) for _ in range(150)]
    texts += ["umber vole sleeps", "ochre newt swims"]
    probes = ["umber vole swims", "umber newt", "w1 w2 w3", "w1 w1 unseen w2", "", *texts[:20]]
    rows = [(i, t, False) for i, t in enumerate(texts)] + [(1000 + i, t, True) for i, t in enumerate(probes)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held boolean").repartition(3)
    found = language_model.score_texts(docs, F.col("held"), order, block_tokens=100, shard_grams=200).collect()
    score = _katz(texts, order)
    assert {r.doc_id: r.score for r in found} == pytest.approx({i: score(t) for i, t, _ in rows})


def test_pipeline_stages_keep_columns(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.land(stage(spark, docs, folder), "stage")
        assert docs.columns == columns and docs.count() > 0, name
    last = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert last.count() == docs.count()


def test_pipeline_stages_on_odd_rows(spark, tmp_path):
    """Rows without an id or a text, a repeated id, equal rows and columns named like those of the stages."""
    for name, schema in {"labels": "doc_id long, quality int, toxic int", "benchmark": "item_id long, text string"}.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    rows = [(None, filler(1)), (None, filler(2)), (1, filler(3)), (1, filler(4)), (2, filler(5)), (2, filler(5)), (3, filler(5)), (4, None)]
    docs = spark.createDataFrame(
        [(*row, "en", "web", 0, 9, "x") for row in rows],
        "doc_id long, text string, lang string, source string, copies int, size int, row string",
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.land(stage(spark, docs, str(tmp_path)), "stage")
        assert {r.text for r in docs.collect()} == {t for _, t in rows}, name
        assert docs.columns == ["doc_id", "text", "lang", "source", "copies", "size", "row"]
    assert docs.count() == 6
    assert corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).count() == 6
