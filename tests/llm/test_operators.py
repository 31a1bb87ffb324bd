"""Corpus operators against brute-force versions on small, odd tables."""

from __future__ import annotations

import base64
import bz2
import gzip
import hashlib
import lzma
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from quarry.llm import exact, lines, mixing, near, packing, phrases, repeats, secrets, suffixes, topk, toxicity

SCHEMA = "doc_id long, text string, source string, kept string, size long, row string"


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: copies, shared lines and passages, nulls, empty and long texts, accents."""
    rng = random.Random(3)
    words = [f"{a}{b}{c}" for a in ("ka", "Lo", "mé") for b in ("ri", "su", "to") for c in ("n", "x,", "l.", "ß")]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared, menu = prose(45), "  Home | About\t"
    out = [prose(rng.randint(1, 90)) for _ in range(40)]
    out += [f"{prose(15)} {shared} {prose(9)}" for _ in range(4)] + [f"{menu}\n{prose(8)}\n{menu.upper()}" for _ in range(11)]
    long = prose(3000)
    out += [long, long, long.replace(" ", "\n", 40), long + " end", out[0], "zu " * 60, "a b", "a b", "\n", " ", "", "", None, None]
    return out


@pytest.fixture(scope="module")
def documents(spark, texts):
    """The texts with unique ids, a null source among the sources, and columns that operators use too."""
    rows = [(i, t, (None, "b", "a", "c")[i % 4], "x", 1, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def repeated(spark, documents):
    """The same with null ids and rows that repeat in full."""
    return documents.withColumn("doc_id", F.when(F.col("doc_id") % 5 > 0, F.col("doc_id"))).unionByName(documents.limit(20))


def _sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_secrets_in_every_layer():
    plain = "password: made-up-value-1"
    coded = base64.b64encode(plain.encode()).decode()
    packed = base64.b64encode(gzip.compress(coded.encode())).decode()
    for text in (plain, quote(plain), quote(quote(coded + "=")), packed, "".join(f"\\u{ord(c):04x}" for c in plain)):
        found = secrets.find_secrets(f"see {text} there")
        assert any(kind == "assign" and 4 <= start < end <= 4 + len(text) for kind, start, end, _ in found), text
    assert secrets.find_secrets("token: short AKIA123 " + "g" * 40) == []
    assert secrets.find_secrets("x" + "0af3" * 8 + " AKIA" + "Z9" * 6) == [("hex", 1, 33, False), ("access", 34, 50, False)]


@pytest.mark.parametrize("odd", ["\ufeff", "\u00a0", "\u200d", "\x1b[0m", "\0", b"\xff\xe9"])
def test_secrets_beside_odd_characters(odd):
    """The credential is made up."""
    data = (odd if isinstance(odd, bytes) else odd.encode()) + b" password: made-up-value-1"
    for coded in (data, gzip.compress(data)):
        assert [x[0] for x in secrets.find_secrets(f"see {base64.b64encode(coded).decode()} there")] == ["assign"]


@pytest.mark.parametrize("end", ["\n", "\r\n", "\n    "])
def test_secrets_in_wrapped_base64(end):
    """The credential is made up."""
    data = "".join(f"line {k * k}, " for k in range(40)).encode() + b"password: made-up-value-1" + b" and more" * 9
    for before in range(60):
        for coded, exact in ((data[before:], True), (gzip.compress(data[before:]), False)):
            body = base64.b64encode(coded).decode()
            text = "a-heading/that/is/long" + end + end.join(body[k : k + 76] for k in range(0, len(body), 76)) + end + "after"
            found = {x[1:3] for x in secrets.find_secrets(text) if x[0] == "assign"}
            assert found, (before, exact)
            if exact:
                at = data.index(b"password") - before
                start = 22 + len(end) + (c := at * 8 // 6) + c // 76 * len(end)
                assert start in {s for s, _ in found}
    for coded in (b"password: made-up-value-12", gzip.compress(b"password: made-up-value-12", mtime=0)):
        body = base64.b64encode(coded + b" " * (-len(coded) % 3)).decode()
        assert len(secrets.find_secrets(f"{body}{end}Then")) == 1


@pytest.mark.parametrize("pack", [gzip.compress, zlib.compress, bz2.compress, lzma.compress, zstandard.compress])
def test_secrets_in_later_streams_and_far_into_data(pack):
    """The credential is made up."""
    secret = b" password: made-up-value-1"
    for data in (pack(b"first") + pack(secret), pack(pack(b"first") + pack(secret)), pack(b"\n" * ((1 << 26) - 9) + secret)):
        assert [x[0] for x in secrets.find_secrets(base64.b64encode(data).decode())] == ["assign"]
    assert [x[0] for x in secrets.find_secrets(base64.b64encode(pack(b"x^2" + secret)).decode())] == ["assign"]


def test_secret_scan_keeps_every_row(repeated):
    assert secrets.scan_secrets(repeated).select("document.*", "secrets").count() == repeated.count()


@pytest.mark.parametrize("scale", [1, 1000])
def test_top_inner_products(spark, scale):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-90, 90, (300, 7)) * scale
    vectors[40:80] = vectors[3]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows + [(900, None), (901, [1, None]), (902, [])], "id long, values array<long>")
    got = defaultdict(list)
    for r in topk.top_inner_products(df, F.col("id") % 10 == 0, k=4).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.id, r.score))
    for q in range(0, 300, 10):
        scores = vectors @ vectors[q]
        assert got[q] == [(i, scores[i]) for i in sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:4]]


def test_index_is_not_copied_for_every_partition(spark):
    df = spark.range(0, 600, 1, 40).select("id", F.array("id", -F.col("id")).alias("values"))
    pairs = topk.block_pairs(df, F.col("id") % 10 == 0).collect()
    assert [[len(topk.unpack(b)[0]) for b in (r.queries, r.vectors)] for r in pairs] == [[60, 600]]


def test_packing_holds_every_token_once(documents, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack_documents(documents, path, length=128, block=1000).collect()
    whole = defaultdict(dict)
    for r in rows:
        whole[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4")
    encode = packing._tokenizer(path).encode
    for i, text in enumerate(texts):
        assert np.concatenate([whole[i][s] for s in sorted(whole[i])]).tolist() == encode(text or "", add_special_tokens=False).ids + [packing.END]
    places = sorted((r.sequence_id * 128 + r.offset, r.length) for r in rows)
    assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:])) and places[0][0] == 0
    shares = {s: sum(r.length for r in rows if r.source == s) / sum(r.length for r in rows) for s in {r.source for r in rows}}
    middle = places[-1][0] // 128 // 2
    held = Counter()
    for r in rows:
        held[r.source] += r.length * (r.sequence_id < middle)
    assert all(abs(held[s] / 128 / middle - share) < 0.1 for s, share in shares.items())


@pytest.mark.parametrize("at_a_time", [1, 30, 400_000])
def test_strings_of_earlier_documents(monkeypatch, at_a_time):
    monkeypatch.setattr(suffixes, "SORTED", at_a_time)
    rng = random.Random(9)
    base = bytes(rng.choices(b"ab", k=400))
    pieces = [base[k : k + rng.randint(50, 80)] for k in rng.choices(range(320), k=60)] + [b"a" * 50, b"a" * 70, b"b" * 60]
    document = np.array([k // 2 for k in range(len(pieces))])
    seen, want = {}, set()
    for k, piece in enumerate(pieces):
        for s in range(len(piece) - 49):
            if seen.setdefault(piece[s : s + 50], document[k]) != document[k]:
                want.add((k, s))
    piece, within = suffixes.repeated_strings(pieces, document)
    assert want and sorted(want) == list(zip(piece.tolist(), within.tolist()))


@pytest.mark.parametrize("read, part", [(8_000_000, 4_000_000), (3000, 2000)])
def test_repeated_strings(documents, texts, monkeypatch, read, part):
    """Also where little is read and grouped at a time."""
    monkeypatch.setattr(suffixes, "READ", read)
    monkeypatch.setattr(suffixes, "PART", part)
    seen, want = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        grams = [data[s : s + 50] for s in range(len(data) - 49)]
        gone = {s + k for s, g in enumerate(grams) if g in seen for k in range(50)}
        seen.update(grams)
        want[i] = (len(data), len(gone), sum(k - 1 not in gone for k in gone), _sha(bytes(b for k, b in enumerate(data) if k not in gone)))
    got = suffixes.drop_repeated_strings(documents)
    assert {r[0]: tuple(r[1:]) for r in got.select("document.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256)).collect()} == want


def test_recurring_samples_return_once_for_each_share_of_the_texts(spark, monkeypatch):
    """Made-up texts that all quote one passage: more parts of the hash range don't bring more rows for each text."""
    monkeypatch.setattr(repeats, "SHARES", 3)
    rng = random.Random(12)
    prose = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    quoted = prose(900)
    rows = [(k, prose(70) + quoted) for k in range(150)]
    documents = spark.createDataFrame(rows + [(k + 200, t) for k, t in rows[:20]] + [(None, None)], "doc_id long, text string").repartition(5)
    copies, dealt = repeats.dealt_anchors(documents, suffixes._runs, 16)
    assert dealt.where("anchors is not null").count() <= 3 * 16
    assert {r.key_id for r in copies.collect()} == set(range(200, 220))
    seen = dealt.mapInArrow(_ids_and_shares_known, "key_id long, known double").collect()
    assert sorted(r.key_id for r in seen if r.key_id is not None) == list(range(150))
    assert all(r.known > 0.8 for r in seen if r.key_id is not None)


def _ids_and_shares_known(batches):
    for batch, recurring in repeats.texts_beside(batches):
        known = [np.isin(repeats.shortened(least, 16), recurring).mean() if len(least) else 0.0 for least, _ in suffixes._runs(batch["text"])]
        yield pa.RecordBatch.from_arrays([batch["key_id"], pa.array(known, pa.float64())], ["key_id", "known"])


@pytest.mark.parametrize("times", [1, 2])
def test_repeated_passages(documents, texts, times):
    """Also where every row stands twice: both keep what one would."""
    seen, want = set(), {}
    for i, text in enumerate(texts):
        words, gone = (text or "").encode().split(), set()
        for s in range(len(words) - 19):
            window = tuple(words[s : s + 20])
            gone |= set(range(s, s + 20)) if window in seen else set()
            seen.add(window)
        want[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    got = phrases.drop_repeated_passages(documents if times == 1 else documents.unionByName(documents))
    assert sorted(map(tuple, got.select("document.doc_id", "n_words", "n_removed", "kept").collect())) == sorted((i, *w) for i, w in want.items() for _ in range(times))


def test_repeated_passages_move_texts_once(spark, documents, tmp_path):
    """Spark deals the texts out once for both joins, for whole rows and for the report."""
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    stored = spark.read.parquet(str(tmp_path / "documents.parquet"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        for found in (phrases.drop_repeated_passages(stored), phrases.repeated_passages_report(spark, str(tmp_path))):
            found.collect()
            plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
            assert "ReusedExchange [document#" in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_near_duplicates(documents, texts):
    sets = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        sets.append({tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and label[i] != label[j]:
                label = [min(label[i], label[j]) if x in (label[i], label[j]) else x for x in label]
    assert {r.key_id: (r.n_shingles, r.component_id) for r in near.near_duplicates(documents).collect()} == {i: (len(s), label[i]) for i, s in enumerate(sets)}
    assert {r.doc_id for r in near.drop_near_duplicates(documents).collect()} == set(label)


@pytest.mark.parametrize("block", [3, 20])
def test_near_duplicates_of_groups_larger_than_a_block(spark, monkeypatch, block):
    """Made-up texts in chains: each differs from the one before it in a few more words, so the ends are not alike."""
    monkeypatch.setattr(near, "BLOCK", block)
    rng, rows = random.Random(8), []
    for _ in range(4):
        words = [f"w{rng.randrange(10**6)}" for _ in range(150)]
        for _ in range(rng.choice([5, 40])):
            at = rng.randrange(145)
            words = words[:at] + [f"w{rng.randrange(10**6)}" for _ in range(rng.choice([1, 1, 1, 9, 60]))] + words[at + 1 :]
            rows.append(" ".join(words))
    sets = [{tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)} for t in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 85 * len(a | b) and label[i] != label[j]:
                label = [min(label[i], label[j]) if x in (label[i], label[j]) else x for x in label]
    got = near.near_duplicates(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"), percent=85).collect()
    assert {r.key_id: r.component_id for r in got} == dict(enumerate(label)) and len(got) == len(rows)
    assert len(set(label)) > 4


@pytest.mark.parametrize("block", [20, 40])
def test_sets_compared_at_a_time_are_bounded(spark, monkeypatch, block):
    """Every two sets of a component with different labels meet once at least, in groups of two blocks at most."""
    monkeypatch.setattr(near, "BLOCK", block)
    members = [(k, 1, 0 if k < 90 else k // 2) for k in range(120)] + [(k, 2, 7) for k in range(200, 260)]
    placed = near._meet_apart(spark.createDataFrame(members, "node long, component long, label long")).collect()
    cells = defaultdict(list)
    for r in placed:
        cells[r.first, r.second].append(r)
    assert max(map(len, cells.values())) <= 4 * block and {r.node for r in placed} == set(range(120))
    met = {(a.node, b.node) for c in cells.values() for a in c for b in c if a.side != b.side or c[0].first == c[0].second}
    assert all((a, b) in met for a, _, x in members[:120] for b, _, y in members[:120] if x != y)


def test_exact_copies(documents, texts):
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    kept = exact.drop_exact_copies(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {min(g)[1] for g in groups.values()}


def test_rows_that_repeat_leave_one(repeated):
    distinct = repeated.select(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", "")).distinct().count()
    assert exact.drop_exact_copies(repeated).count() == distinct


def test_shared_lines(documents, texts):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").encode().lower()
    count = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")} if k)
    got = {r[0]: r[1] for r in lines.drop_shared_lines(documents).select("document.doc_id", "kept").collect()}
    assert got == {i: "\n".join(x for x in (t or "").split("\n") if count[key(x)] < 10) for i, t in enumerate(texts)}


def test_mix_meets_targets_and_repeats_itself(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(1, 60), rng.choice(["a", "b", "c", None])) for i in range(900)]
    df = spark.createDataFrame(rows + [(1000, "", "a"), (1001, None, "z")], "doc_id long, text string, source string")
    taken = mixing.copies_to_take(df).collect()
    by = defaultdict(lambda: [0, 0])
    for r in taken:
        assert 0 <= r.copies <= 2
        by[r.source] = [by[r.source][0] + r.size * r.copies, r.target]
    assert all(abs(words - target) <= 5 for words, target in by.values())
    assert sorted(map(str, taken)) == sorted(map(str, mixing.copies_to_take(df.repartition(5)).collect()))
    assert mixing.mix_sources(df).count() == sum(r.copies for r in taken)


def test_toxicity_on_held_out_texts():
    """Made-up prose; one kind of text uses some made-up insults."""
    rng = random.Random(4)
    prose = lambda: [rng.choice("lorem ipsum dolor sit amet elit sed do magna ut enim quis".split()) for _ in range(80)]
    data = [(prose() + (rng.choices(["grubhead", "snotwit", "mudbrain"], k=4) if k % 4 == 0 else []), int(k % 4 == 0)) for k in range(400)]
    told = [(" ".join(rng.sample(w, len(w))), y) for w, y in data]
    model = toxicity.fit(*map(list, zip(*told[:300])))
    assert [int(s >= 0.3) for s in model.score(t for t, _ in told[300:])] == [y for _, y in told[300:]]
    assert toxicity.fit([], []).score(["any", None]).tolist() == [0, 0]


def test_toxicity_with_many_terms_that_ordinary_texts_quote():
    """Made-up prose; toxic texts use three of 80 made-up insults, and each of these stands in one ordinary text too."""
    rng = random.Random(5)
    usual = [f"{a}{b}" for a in ("lo", "ip", "do", "si", "am", "el") for b in ("rem", "sum", "lor", "tet", "ma")]
    insults = [f"{a}{b}" for a in ("grub", "snot", "mud", "slop", "rot", "muck", "drip", "grime") for b in "head wit brain face nose chin foot ear toe lip".split()]
    told = [(rng.choices(usual, k=60) + (rng.sample(insults, 3) if k % 2 else insults[k // 2 : k // 2 + 1]), k % 2) for k in range(1200)]
    told = [(" ".join(rng.sample(w, len(w))), y) for w, y in told]
    scores = toxicity.fit(*map(list, zip(*told[:1000]))).score(t for t, _ in told[1000:])
    right = [(s >= 0.5) == y for s, (_, y) in zip(scores, told[1000:])]
    assert sum(right) >= 180


@pytest.mark.parametrize("per_label", [60, 3000])
def test_toxicity_scores_mean_the_same_in_every_sample(spark, per_label):
    """One made-up text in ten is labelled toxic, and no word tells which."""
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices("lorem ipsum dolor sit amet elit".split(), k=30)), int(i % 10 == 0)) for i in range(600)]
    told = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(told.select("doc_id", "text"), told.select("doc_id", "toxic"), per_label)
    assert model.score(["lorem ipsum"])[0] == pytest.approx(0.1, abs=0.03)


@pytest.mark.parametrize("operator", [
    secrets.scan_secrets, lines.drop_shared_lines, exact.drop_exact_copies, near.drop_near_duplicates, mixing.mix_sources,
    phrases.drop_repeated_passages, suffixes.drop_repeated_strings,
    lambda d: packing.pack_documents(d, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")),
])
def test_odd_rows_and_empty_tables(repeated, operator):
    assert operator(repeated).count() > 0
    assert operator(repeated.limit(0)).count() == 0
