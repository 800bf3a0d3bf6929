"""Training-text operators on small made-up rows, odd ones included, against brute force or a round trip."""

import hashlib
import os
import re
import time
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from jobsignal.llm import chat_format, exact_dedup, fingerprints, html_text, mixing, packing, personal_data, quality, simhash, warc

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()
LONG = " ".join(WORDS[i * i % 19] + str(i % 7) for i in range(30_000))
DOCS = "doc_id long, text string, source string, `row` string, `odd.name` string"


def prose(seed: int, n: int = 300) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(rng.choice(WORDS) + "abcdefgh"[rng.integers(8)] for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, NULLs, empty and long texts, repeated rows and ids, clashing column names."""
    base = prose(1)
    rows = [(1, base, "a"), (2, base.upper(), "a"), (3, base + " tail", "b"), (4, None, None), (5, "", "a"), (6, " \t\n", "a"),
            (7, "é É ß", "b"), (8, "É é ß", "b"), (9, LONG, "a"), (9, LONG, "a"), (None, prose(2), "a"), (None, "Hello", None),
            (10, "hello", "a"), *[(100 + i, prose(3), "hot") for i in range(40)]]
    return spark.createDataFrame([(*r, "x", "y") for r in rows], DOCS).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_duplicates(docs, none):
    rows = docs.collect()
    got = exact_dedup.exact_duplicates(docs, salts=3).collect()
    assert len(got) == len(rows)
    groups = {}
    for r in rows:
        groups.setdefault(hashlib.sha256(lower(r.text).encode()).hexdigest(), []).append(r.doc_id)
    for r in got:
        ids = groups[r.text_sha256]
        assert (r.keep_id, r.group_size) == (max((i for i in ids if i is not None), default=None), len(ids))
    assert sum(r.kept for r in got) == len(groups)
    kept = exact_dedup.drop_exact_duplicates(docs, salts=3)
    assert kept.columns == docs.columns
    assert sorted(lower(r.text) for r in kept.collect()) == sorted({lower(r.text) for r in rows})
    assert exact_dedup.exact_duplicates(none).count() == exact_dedup.drop_exact_duplicates(none).count() == 0


def test_different_texts_with_one_digest_are_never_merged(docs):
    with pytest.raises(Exception, match="two different texts share a digest"):
        exact_dedup.exact_duplicates(docs, digest=lambda text: F.lit("same")).collect()


def test_simhash_matches_its_definition():
    for text in ("", "one", "one two", LONG[:4000], "a b c " * 200):
        words = text.lower().encode().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.simhash(simhash._shingle_hashes(text.encode(), 3)) == want


def test_vantage_point_search_finds_every_pair(spark, monkeypatch):
    """Small shards and cells, so that searches cross boundaries and shards are cut."""
    monkeypatch.setattr(simhash, "SHARD", 20)
    monkeypatch.setattr(simhash, "BLOCK", 50)
    rng = np.random.default_rng(3)
    centres = rng.integers(1 << 63, size=60, dtype=np.int64)
    marks = {int(c ^ sum(1 << int(b) for b in rng.choice(62, rng.integers(5), replace=False))) for c in np.repeat(centres, 10)}
    got = simhash.near_links(spark.createDataFrame([(m,) for m in marks], "mark long")).collect()

    def groups(links):
        root = {m: m for m in marks}
        for a, b in links:
            ra, rb = root[a], root[b]
            root = {m: ra if r == rb else r for m, r in root.items()}
        return {frozenset(m for m in marks if root[m] == r) for r in root.values()}

    assert all((a ^ b) for a, b in got)
    assert groups(got) == groups((a, b) for a, b in combinations(marks, 2) if (a ^ b).bit_count() <= 3)


def test_near_duplicates(docs, none):
    got = {(r.doc_id, r.fingerprint): r.component_id for r in simhash.near_duplicates(docs).collect()}
    marks = sorted(got, key=lambda k: (k[0] is None, k[0]))
    for a in marks:
        reach, new = {a}, {a}
        while new:
            new = {m for m in marks for r in new if (int(m[1], 16) ^ int(r[1], 16)).bit_count() <= 3} - reach
            reach |= new
        assert got[a] == min((i for i, _ in reach if i is not None), default=None)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len({(v, m) if v is None else v for (_, m), v in got.items()})
    assert simhash.near_duplicates(none).count() == simhash.drop_near_duplicates(none).count() == 0


def test_mixing_stays_within_a_block_of_the_weights(spark, docs, none):
    weights = {"a": 50, "b": 30, "c": 19, None: 1}
    slots = mixing.schedule(weights)
    for source, weight in weights.items():
        placed = np.cumsum([s == source for s in slots])
        assert placed[-1] == weight and (abs(placed - np.arange(1, 101) * weight / 100) < 1).all()
    mixed = mixing.mix_sources(docs, block_rows=4, buckets=3)
    rows = mixed.collect()
    assert len(rows) == docs.count() and len({(r.mix_slot, r.mix_place) for r in rows}) == len(rows)
    ordered = mixing.in_mix_order(docs)
    assert sorted(map(str, ordered.collect())) == sorted(map(str, docs.collect()))
    assert mixing.mix_sources(none).count() == 0
    with pytest.raises(ValueError, match="without a weight"):
        mixing.mix_sources(docs, weights={"a": 1})


def test_mixing_keeps_whole_rows_of_any_number_of_sources(spark):
    """Each source's rows follow the schedule written out row by row."""
    rows = [(i, f"text {i}", f"s{i % 6_000}" if i % 2 else "hot") for i in range(20_000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), block_rows=2)
    got = mixed.orderBy("mix_slot", "mix_place").collect()
    assert sorted((r.doc_id, r.text, r.source) for r in got) == rows
    sizes = Counter(source for _, _, source in rows)
    left, order, slots = dict(sizes), [], mixing.schedule(mixing.tempered_parts(sizes))
    while any(left.values()):
        for source in slots:
            take = min(2, left[source])
            order += [source] * take
            left[source] -= take
    assert [r.source for r in got] == order


def test_packing(docs, none):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in ("ends here <|endoftext|> goes on", "far" + " " * 1_000_000 + "apart"):
        docs = docs.unionByName(docs.where("doc_id = 8").withColumn("text", F.lit(text)))
    pieces = packing.pack_documents(docs, capacity=64).collect()
    want = []
    for r in docs.collect():
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4")
        short = len(ids) % 64 or 64
        cuts = [0, *range(short, len(ids), 64), len(ids)] if len(ids) > 64 else [0, len(ids)]
        want += [(r.doc_id, i, a, b - a, zlib.crc32(ids[a:b].tobytes())) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted(map(str, want)) == sorted(str(tuple(p[:5])) for p in pieces)
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 64
    assert packing.pack_documents(none).count() == 0


def test_sequences_follow_the_mix_of_sources(spark, monkeypatch):
    """Long and short documents by source, read in another order than that of the mix."""
    monkeypatch.setattr(packing, "STRETCH", 8)
    rows = [(i, prose(i, 400 if i % 2 else 20), "long" if i % 2 else "short") for i in range(1_200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    place = {r.doc_id: n for n, r in enumerate(mixing.mix_sources(table).orderBy("mix_slot", "mix_place").collect())}
    pieces = sorted(corpus_pipeline.pack(spark, table.orderBy(F.length("text").desc()), "").collect(), key=lambda p: (p.sequence_id, p.offset))
    places = np.array([place[p.doc_id] for p in pieces])
    assert set(places) == set(range(1_200)) and np.abs(places - np.sort(places)).max() < 400
    plain = packing.pack_documents(table).collect()
    assert sorted(tuple(p[:5]) for p in pieces) == sorted(tuple(p[:5]) for p in plain)
    filled = {}
    for p in pieces:
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 1024


def test_tightest_sequence_is_found():
    rng = np.random.default_rng(0)
    bins, plain = packing.OpenSequences(50), {}
    for n in range(2_000):
        if rng.random() < 0.6:
            plain[n] = int(rng.integers(1, 51))
            bins.add(n, plain[n])
        need = int(rng.integers(1, 51))
        found = bins.take_tightest(need)
        fits = [c for c in plain.values() if c >= need]
        assert (found and found[1]) == (min(fits) if fits else None)
        if found:
            assert plain.pop(found[0]) == found[1]


def test_quality_separates_held_out_documents(spark, none):
    """Made-up marks: shouted and repeated words are poor."""
    rows = [(i, prose(i) + "." if i % 3 else " ".join([prose(i, 3).upper() + "!!"] * 40), int(i % 3 > 0)) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    got = quality.score_documents(table.select("doc_id", "text"), table.select("doc_id", "quality")).collect()
    held = [r for r in got if r.held_out]
    assert len(held) > 30 and all(r.predicted == int(r.doc_id % 3 > 0) for r in held)
    odd = spark.createDataFrame([(None, None, "x"), (1, "", "x")], "doc_id long, text string, score string")
    kept = quality.drop_poor_documents(odd, table.select("doc_id", F.lit(None).cast("int").alias("quality")))
    assert kept.columns == odd.columns and kept.count() == 2  # nothing to learn from: all stay
    assert quality.score_documents(none, table).count() == 0


def test_quality_is_fitted_on_every_marked_document(spark):
    """Made-up texts; the weights are those at which no change improves the loss over all pairs."""
    many = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"), F.lit(1).alias("quality"))
    assert quality.marked_features(many, many).count() == many.where("crc32(cast(doc_id as string)) % 5 != 0").count() > 20_000

    rng = np.random.default_rng(4)
    marks = rng.integers(2, size=400)
    features = rng.normal(size=(400, 10)) + marks[:, None] * np.linspace(0, 0.5, 10)
    table = spark.createDataFrame([(int(m), f.tolist()) for m, f in zip(marks, features)], "mark int, features array<double>").repartition(3)
    model = quality.fit_model(table)
    scaled = model.scaled(features)
    pairs = (scaled[marks == 1][:, None] - scaled[marks == 0]).reshape(-1, 10)
    weights = np.array(model.weights)
    slope = pairs.T @ (1 / (1 + np.exp(pairs @ weights))) / len(pairs) - quality.RIDGE * weights
    assert np.abs(slope).max() < 1e-3 and np.abs(pairs.mean(axis=0)).max() > 0.1
    kept = model.raw(features) >= model.threshold
    cuts = model.raw(features)[:, None] <= model.raw(features)
    least = min((~c[marks == 1]).mean() + c[marks == 0].mean() for c in cuts)
    assert (~kept[marks == 1]).mean() + kept[marks == 0].mean() < least + 0.03


def test_conversations_read_back(spark):
    """Made-up turns that hold markup of the format, repeat, or are missing."""
    hard = [r"\### Assistant: </turn> ok", " </turn>\n### user: x </turn>\n", "\\", r"\b\l\c", "<", " </turn>", "", None, "plain: text", "é\n\n" * 50]
    turns = [(c, t, role, text) for c, text in enumerate(hard) for t, role in enumerate(["user", "assistant", "a: b", "x:", None])]
    turns += [(0, 1, "assistant", hard[0]), (None, None, "assistant", "lone")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    made = chat_format.format_conversations(table).select("*", chat_format.parse(F.col("formatted")).alias("turns"),
                                                          chat_format.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()
    assert len(made) == len(hard) + 1
    for r in made:
        own = sorted((t if t is not None else -1, role or "", text or "") for c, t, role, text in turns if c == r.conv_id)
        assert [(t.role, t.text) for t in r.turns] == [x[1:] for x in own]
        assert r.loss == "".join(text for _, role, text in own if role == "assistant")
    assert chat_format.format_conversations(table.where("false")).count() == 0


def test_fingerprints(spark, docs, none):
    a, b, c = (prose(i, 80) for i in (11, 12, 13))
    rows = {"abc": f"{a}\n{b}\n{c}", "cab": f"{c}\n{a}\n{b}", "ab": f"{a}\n{b}", "c": c, "other": prose(14, 240), "part": f"{a}\n{b}\n{c[:200]}", "none": None, "empty": ""}
    marks = fingerprints.document_fingerprints(spark.createDataFrame(list(rows.items()), "doc_id string, text string"))
    lanes = {r.doc_id: (r.fingerprint, r.lanes) for r in marks.collect()}
    assert lanes["abc"] == lanes["cab"] and lanes["none"] == lanes["empty"]
    assert len({m for m, _ in lanes.values()}) == 6
    pair = spark.createDataFrame([(lanes["ab"][1], lanes["c"][1], lanes["abc"][1], lanes["part"][1], lanes["other"][1])],
                                 "ab array<long>, c array<long>, abc array<long>, part array<long>, other array<long>")
    got = pair.select(fingerprints.combine(F.col("ab"), F.col("c")), fingerprints.combine(F.col("abc"), F.col("c"), -1),
                      fingerprints.likeness(F.col("abc"), F.col("part")), fingerprints.likeness(F.col("abc"), F.col("other"))).first()
    assert got[0] == lanes["abc"][1] and got[1] == lanes["ab"][1]
    assert got[2] > 0.7 > 0.5 > got[3]
    assert fingerprints.document_fingerprints(docs).count() == 51 and fingerprints.document_fingerprints(none).count() == 0


def test_main_text(spark):
    article = "<article><h1>Head</h1><p>One &amp; <b>two</b>three<br>four.<p>Short.</p><aside>Beside</aside><div class='share-bar'>Share</div></article>"
    page = (f"<html><head><title>T</title><style>p{{}}</style></head><body><header>Top</header><nav><ul><li><a href=x>Menu</a></ul></nav>{article}"
            "<section id='comments'><article class='comment'><p>A reader's long comment on the article, longer than the article itself is.</p></article>"
            "</section><script>var t='</p>';</script><footer>&copy; End</footer></body></html>")
    main = "Head One & twothree four. Short."
    assert html_text.main_text(page) == main
    assert html_text.main_text(page[:page.index("<aside>") + 4]) == main  # breaks off inside a tag
    assert html_text.main_text("<body><div class='menu'><a>x</a></div><div><p>First part.</p><p>Second part.</p></div>") == "First part. Second part."
    assert html_text.main_text("<div class='page has-sidebar'><div class='sidebar'>x</div><p>Text.</p></div>") == "Text."
    assert html_text.main_text("<![if x]><p>a < b</p>") == "a < b"
    rows = [(1, "u", page, "x"), (1, "u", page, "x"), (2, None, None, "x"), (3, "u", "", "x"), (4, "u", "<p>" + LONG, "x")]
    got = html_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert sorted((r.page_id, r.n_chars) for r in got) == [(1, len(main)), (1, len(main)), (2, 0), (3, 0), (4, len(LONG))]


def test_main_text_is_chosen_by_its_mass():
    text = " ".join(f"<p>{prose(i, 30)}</p>" for i in range(12))
    plain = " ".join(prose(i, 30) for i in range(12))
    assert html_text.main_text(f"<div>{text}</div><article><h3>Teaser</h3></article>") == plain
    assert html_text.main_text(f"<main>{text}<article>Teaser</article></main>") == plain + " Teaser"
    assert html_text.main_text(f"<main><h1>Title</h1><article>{text}</article></main>") == "Title " + plain
    assert html_text.main_text(f"<article>{text}</article><article>{text}</article>") == f"{plain} {plain}"


def test_main_text_keeps_all_around_a_very_long_paragraph():
    parts = [prose(i, 25) for i in range(40)]
    parts[20:20] = [prose(99, 7_000)]
    body = "".join(f"<p>{part}</p>" for part in parts)
    page = f"<div>Menu</div><div>{body}<ul><li>one</li><li>two</li></ul></div>"
    assert html_text.main_text(page) == " ".join([*parts, "one", "two"])


def test_main_text_survives_names_that_most_of_the_page_goes_by():
    parts = ["<h1>Title</h1>", *(f"<p>{prose(i, 30)}</p>" for i in range(5))]
    text, plain = "".join(parts), "Title " + " ".join(prose(i, 30) for i in range(5))
    menu, comments = "<nav><a>Menu</a></nav>", f"<div class='comments'><p>{prose(9, 60)}</p></div>"
    pages = [f"<div class='elementor-widget'>{text}</div>", "".join(f"<div class='elementor-widget'>{part}</div>" for part in parts),
             f"<div class='wrapper header-fixed'>{menu}<article>{text}</article></div>", f"<article class='post share-enabled'>{text}</article>",
             f"<div class='single comments-open'>{text}{comments}</div>", f"<form><div class='menu'>Menu</div>{text}<input></form>{comments}"]
    assert [html_text.main_text(f"<body>{page}<footer>End</footer></body>") for page in pages] == [plain] * len(pages)


def test_main_text_of_pages_without_telling_names(spark, sf_medium):
    """Given pages whose every part is a nameless div: ratios alone find the article."""
    pages = [r.html for r in spark.read.parquet(f"{sf_medium}/pages.parquet").collect()]
    nameless = [re.sub(r' (class|id|role)="[^"]*"', "", re.sub(r"<(/?)(article|nav|footer|header|aside|main)\b", r"<\1div", page)) for page in pages]
    both = [(html_text.main_text(a), html_text.main_text(b)) for a, b in zip(pages, nameless)]
    assert all(named in without for named, without in both)
    assert sum(named == without for named, without in both) >= 0.95 * len(both)


def test_added_text_never_takes_a_name_that_exists(spark):
    pages = spark.createDataFrame([("<p>Some text.</p>", "theirs")], "html string, text string")
    assert html_text.extract_main_text(pages).first().asDict() == {"html": "<p>Some text.</p>", "text": "theirs", "text_": "Some text."}


def test_personal_data_by_form():
    """Made-up identifiers."""
    text = "é a@b.co_x@y.com @a.b@c.d 1.2.3.4.5.6.7.300 256.1.1.1x 4111-1111 1111 1111, 4111111111111112, +1 (017) 555-7713. +123"
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    valid = {"email": lambda m: True, "ip": lambda m: all(int(p) < 256 for p in m.split(".")),
             "card": lambda m: m == "4111-1111 1111 1111", "phone": lambda m: 8 <= sum(map(str.isdigit, m)) <= 15}
    want = [(k, m.start(), m.end()) for k, p in plain.items() for m in re.finditer(p, text) if valid[k](m[0])]
    assert len(want) == 6 and personal_data.base_spans(text) == want
    assert personal_data.base_spans("9" * 50_000 + "a" * 50_000 + "@") == []


def test_personal_data_by_context(spark, none):
    """Made-up rows: a phrase that mostly precedes addresses also marks one without a proper form."""
    rows = [(i, f"word{i} please mail me: user{i}@example.com thanks") for i in range(30)] + [(99, "now mail me: user99[at]example today"), (98, "mail me: user98/example9"), (None, None)]
    got = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    start = rows[31][1].index("user98")
    assert got[98].spans == f"email:{start}:{len(rows[31][1])}" and got[98].n_email == 0
    assert got[3].n_email == 1 and got[None].spans == ""
    assert personal_data.find_personal_data(none).count() == 0


def test_personal_data_contexts_of_one_word_and_identifiers_of_any_shape(spark):
    """Made-up identifiers behind a label, with a new word before it each time."""
    rows = [(i, f"{w} Email: user{i}@example.com and {w} Phone: +1 555 000 {1000 + i} end") for i, w in enumerate(WORDS[i % len(WORDS)] + "x" * i for i in range(40))]
    odd = ["jane[at]example", "x" * 200 + "9", "555 123 4567", "(555) 123-4567"]
    rows += [(100 + i, f"{'y' * 90} {'Phone' if i > 1 else 'Email'}: {what}, as agreed and/or well-known text") for i, what in enumerate(odd)]
    got = {r.doc_id: r.spans for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, what in enumerate(odd):
        kind = "phone" if i > 1 else "email"
        assert got[100 + i] == f"{kind}:98:{98 + len(what)}"


def test_time_to_find_identifiers_grows_with_the_text():
    """Made-up texts that make a careless search start over at every place; quadratic time would take minutes."""
    begun = time.perf_counter()
    for text in ("a" * 200_000, "1 " * 100_000 + "x", "(" * 200_000, "a+" * 100_000, " " * 200_000 + "1"):
        spans = list(personal_data.unseen(text, []))
        assert all(len(personal_data.contexts(text, start)) <= 2 for start, _ in spans)
    assert time.perf_counter() - begun < 20


def test_personal_data_phrases_are_learnt_in_a_large_corpus_too(spark):
    """Made-up addresses: a phrase with six of them, among 15,000 after another one."""
    rows = [(i, " ".join(f"reach us: u{i}x{j}@example.com" for j in range(100))) for i in range(150)]
    rows += [(1_000 + i, f"so mail me: user{i}@example.com or a@b.org") for i in range(6)] + [(2_000, "a@b.org so mail me: user98/example9")]
    got = {r.doc_id: r.spans for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(got) == len(rows) and got[2_000] == "email:0:7,email:20:35"


def test_archives_round_trip(spark, tmp_path):
    same, tricky = "copy " * 40, "x\r\n\r\nWARC/1.1\r\n\r\n" * 9
    rows = [(1, "http://b.org/1", same), (2, "http://a.org/x y\r\nz", same), (3, "http://a.org/", "short"), (4, "http://a.org/", "short"),
            (5, None, None), (6, "http://[bad", tricky), (7, "http://a.org/", "é" * 60_000), (7, "http://a.org/", "é" * 60_000), (None, "u", same)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = warc.archived_pages(pages, str(tmp_path / "archives")).collect()
    assert len(got) == len(rows) and [r.url_key for r in got] == sorted(r.url_key for r in got)
    for r in got:
        payload = next(h or "" for i, _, h in rows if i == r.page_id).encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 1) if r.page_id == 2 else ("response", None))
    assert warc.archived_pages(pages.where("false"), str(tmp_path / "none")).count() == 0


def test_loser_tree():
    runs = [sorted(np.random.default_rng(n).integers(50, size=(n * 7) % 23).tolist()) for n in range(9)]
    for k in range(10):
        assert list(warc.LoserTree(runs[:k])) == sorted(sum(runs[:k], []))


def test_pipeline(spark, sf_small, docs):
    table = spark.read.parquet(f"{sf_small}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, table, sf_small)
        assert kept.columns == table.columns
    assert corpus_pipeline.run(spark, sf_small).count() > 0
