"""Each corpus operator on small rows made up for the test, against brute force, a round trip or known answers."""

import collections
import hashlib
import io
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pennant.llm import archives, cross_entropy, decontaminate, fingerprints, identifiers, main_text, near_duplicates, packing, quality

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id long"
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def texts() -> list[tuple[int | None, str | None]]:
    """Invented texts: copies, near copies, a shared passage, and odd rows."""
    rnd = random.Random(3)
    word = lambda: "".join(rnd.choice("abcdefgé") for _ in range(rnd.randint(2, 6)))
    say = lambda n: [word() for _ in range(n)]
    base, passage = say(120), say(40)
    rows = [(i, " ".join(say(rnd.randint(1, 150)))) for i in range(40)]
    rows += [(100 + i, " ".join(base)) for i in range(5)]
    for i in range(40):
        near = list(base)
        for _ in range(rnd.randint(1, 3)):
            near[rnd.randrange(120)] = word()
        rows.append((200 + i, " ".join(near)))
    rows += [(300 + i, " ".join(say(30) + passage + say(30))) for i in range(25)]
    rows += [(400, None), (401, ""), (402, " \t\n"), (403, "one two three four"), (404, "ONE two three four"), (405, "one two three four five"), (406, "word " * 30_000), (None, "no id here at all"), (0, rows[0][1]), (1, rows[2][1])]
    return rows


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en" if (i or 0) % 2 else None, f"s{(i or 0) % 3}" if i != 7 else None, None if t is None else len(t), 9) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    return frame(spark, texts()).repartition(6).persist()


def brute_force_groups(rows):
    sets = []
    for _, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(FOLD))
        sets.append({tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    parent = list(range(len(rows)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and (100 * both >= 80 * len(sets[a] | sets[b])) or (rows[a][0] is not None and rows[a][0] == rows[b][0]):
                parent[root(a)] = root(b)
    least = collections.defaultdict(list)
    for k, (i, _) in enumerate(rows):
        least[root(k)] += [] if i is None else [i]
    return sorted(((i, len(s), min(least[root(k)], default=None)) for k, ((i, _), s) in enumerate(zip(rows, sets, strict=True))), key=str)


def test_near_duplicates_equal_brute_force(docs):
    assert sorted(map(tuple, near_duplicates.near_duplicates(docs).collect()), key=str) == brute_force_groups(texts())


def test_sets_over_the_threshold_share_an_index_entry():
    rnd = np.random.default_rng(1)
    universe = np.sort(rnd.integers(0, 2**63, 3000).astype(np.uint64))
    for share in (0.0, 0.5, 1.0):
        frequent = np.sort(rnd.choice(universe, int(len(universe) * share), replace=False))
        for n in (2, 4, 5, 7, 20, 60, 200):
            for _ in range(20):
                one = np.sort(rnd.choice(universe, n, replace=False))
                two = np.sort(rnd.choice(one, -(-n * 80 // 100), replace=False))
                assert set(near_duplicates.signatures(one, frequent, 80)[0]) & set(near_duplicates.signatures(two, frequent, 80)[0])


@pytest.mark.parametrize("broadcast_rows", [1_000_000, 0])
def test_benchmark_passages_equal_brute_force(spark, docs, broadcast_rows):
    rows = texts()
    passage = rows[-20][1].split()[32:60]
    items = [(1, " ".join(passage)), (1, "three four"), (2, "FIVE"), (3, None), (4, "..."), (None, "no id")]
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = collections.defaultdict(set)
    for i, t in items:
        w = pattern.findall((t or "").translate(FOLD))
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k : k + 10])].add(i)
    want = []
    for i, t in rows:
        w, hit, named = pattern.findall((t or "").translate(FOLD)), set(), set()
        for size in {len(k) for k in windows}:
            for k in range(len(w) - size + 1):
                if own := windows.get(tuple(w[k : k + size])):
                    hit |= set(range(k, k + size))
                    named |= own - {None}
        want.append((i, len(w), len(hit), sorted(map(str, named))))
    found = decontaminate.find_benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string"), broadcast_rows=broadcast_rows)
    got = found.select("doc_id", "n_words", decontaminate.covered_words(F.col("passages")), "items").collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_packing_holds_every_id_once_and_keeps_the_mixture(docs):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    own = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = packing.pack(docs.where("doc_id >= 2"), os.path.join(folder, "byte_bpe_50k.tiktoken"), window_sequences=4)
    rows = pieces.toPandas().sort_values(["doc_id", "start"])
    for i, t in ((i, t) for i, t in texts() if i is not None and i >= 2):
        ids = np.array([*own.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        assert b"".join(rows[rows.doc_id == i].token_ids) == ids
    sizes = {r.sequence_id: (r.n_tokens, len(r.token_ids)) for r in packing.sequences(pieces).collect()}
    assert all(sizes[k] == (1024, 4096) for k in range(len(sizes) - 1))


def test_mixture_follows_given_rates():
    mix = packing.Mixture([100_000, 100_000], [3.0, 1.0])
    given = mix.given(np.array([40_000, 200_000]))
    assert abs(given[0, 0] - 30_000) <= 256 and list(given[1]) == [100_000, 100_000]


def test_archives_round_trip(spark):
    rows = [(3, "http://a/ b", "<p>é" * 50), (1, None, "<p>é" * 50), (2, "u", None), (5, "u", ""), (4, "u", "x" * 200_000), (1, "v", "other"), (None, "w", "lonely")]
    found = archives.read_archives(*archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"))).collect()
    got = sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found), key=str)
    size = lambda t: (len((t or "").encode()), archives.digest((t or "").encode()))
    revisits = {3: 1, 5: 2}
    assert got == sorted(((i, *size(t), "revisit" if i in revisits else "response", revisits.get(i)) for i, _, t in rows), key=str)


def test_archive_begins_with_its_dictionary():
    records = [archives.record(i, f"http://a/{i}", (f"<html><body>page {i} " + "menu and footer " * 40).encode()) for i in range(300)]
    sink = io.BytesIO()
    archives.write_archive(sink, records)
    assert sink.getvalue()[:4] == bytes.fromhex("5d2a4d18")
    sink.seek(0)
    assert [h["WARC-Page-ID"] for h, _ in archives.read_archive(sink)] == [str(i) for i in range(300)]


def test_fixed_formats():
    card = "4111 1111 1111 1111"
    text = f"x a.b@c-d.org. 1.2.3.4 a 1.2.3.400 b {card} c +1 (614) 555-8001 d 4111 1111 1111 1112"
    assert [(k, text[a:b]) for k, a, b in identifiers.fixed_formats(text)] == [("email", "a.b@c-d.org"), ("ip", "1.2.3.4"), ("card", card), ("phone", "+1 (614) 555-8001")]


def test_context_discovers_identifiers(spark):
    # keys and account names made up for the test
    rows = [(i, f'say é api key = "{hashlib.md5(str(i).encode()).hexdigest()}" end') for i in range(20)] + [(50, 'the api key = "zz-19-top-77" end'), (51, "room zz-19-top-78"), (52, None)]
    found = {r.doc_id: r.spans for r in identifiers.find_identifiers(frame(spark, rows)).collect()}
    assert [rows[20][1][s.start : s.end] for s in found[50]] == ["zz-19-top-77"]
    assert found[51] == [] and found[52] == [] and len(found[3]) == 1


def test_one_word_at_the_start_of_a_line_is_context(spark):
    # keys made up for the test
    rows = [(i, f'{"first line" if i % 2 else ""}\napi_key="{hashlib.md5(str(i).encode()).hexdigest()}"') for i in range(20)] + [(50, 'api_key="zz-19-top-77"'), (51, 'so\napi_key="zz-19-top-78" end'), (52, 'other="zz-19-top-79"')]
    found = {r.doc_id: r.spans for r in identifiers.find_identifiers(frame(spark, rows)).collect()}
    assert [[t[s.start : s.end] for s in found[i]] for i, t in rows[20:]] == [["zz-19-top-77"], ["zz-19-top-78"], []]


def test_fingerprints_recover_the_differing_pieces(spark):
    rows = [(1, "a b\nc d\ne f", "a b\nc d\ng h"), (2, "same", "same"), (3, None, ""), (4, "x y " * 5000, "x y " * 4000), (5, " ".join(map(str, range(3000))), " ".join(map(str, range(3000, 6000))))]
    found = {r.doc_id: r for r in fingerprints.compare_versions(spark.createDataFrame(rows, "doc_id long, old string, new string"), "old", ["new"], ["doc_id"], digests=True).collect()}
    for i, old, new in rows:
        sides = [set(fingerprints.pieces(pa.array([t], pa.string()))[0].view(np.int64).tolist()) for t in (old, new)]
        assert set(found[i].new_removed) == sides[0] - sides[1] and set(found[i].new_added) == sides[1] - sides[0]
    assert found[2].old_fingerprint == found[2].new_fingerprint and found[2].new_likeness == found[3].new_likeness == 1.0


def test_main_text_of_unseen_layouts():
    rnd, words = np.random.default_rng(5), [f"w{i}" for i in range(500)]
    net, wrong, total = main_text.fit(words), 0, 0
    for _ in range(60):
        page, main = main_text.layout(rnd, words)
        own = main_text.blocks(page)
        labels = net.label([main_text.vectors(own)])[0]
        wrong += sum(bool(y) != (t in main and "title" not in p) for (p, t, _), y in zip(own, labels, strict=True))
        total += len(own)
    assert wrong <= total * 0.02
    assert main_text.blocks("<p>a &amp;\n b<br>c</p><script>no</script><!-- no --><p>d") == [(("p",), "a & b c", 0), (("p",), "d", 0)]
    assert main_text.blocks("") == []


def test_cross_entropy_prefers_the_target_domain(spark):
    rows = [(i, ("red green blue " if i % 2 else "one two three ") * (5 + i % 7)) for i in range(200)] + [(500, None), (501, "...")]
    own = frame(spark, rows)
    got = {r.doc_id: r.score for r in cross_entropy.cross_entropy_difference(own, own.where("doc_id % 4 = 1").select("doc_id")).collect()}
    assert max(got[i] for i in range(1, 200, 2)) < min(got[i] for i in range(0, 200, 2))
    assert got[500] is None and got[501] is None


def test_cross_entropy_counts_every_pair_apart(spark):
    # more distinct words and pairs than a table of a few million slots can tell apart
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(20_000))) for i in range(60)] + [(100, "red green"), (101, "red green blue"), (102, "green red")]
    own = frame(spark, rows)
    got = {r.doc_id: r for r in cross_entropy.cross_entropy_difference(own, own.where("doc_id = 101").select("doc_id")).collect()}
    for i, t in rows[-3:] + rows[:1]:
        words = t.split()
        for loss, others in ((got[i].target_loss, [rows[-2]]), (got[i].background_loss, rows)):
            texts = [o.split() for k, o in others if k != i]
            one, two, total = collections.Counter(w for o in texts for w in o), collections.Counter(p for o in texts for p in zip(o, o[1:])), sum(map(len, texts))
            chance = lambda w: (one[w] + 8 / 2**20) / (total + 8)
            want = [-np.log((two[a, w] + 8 * chance(w)) / (one[a] + 8)) if a else -np.log(chance(w)) for a, w in zip([None, *words], words)]
            assert loss == pytest.approx(np.mean(want), rel=1e-9)


def test_every_unlabelled_document_teaches_the_metadata(spark):
    # texts made up for the test; the only documents of one source come last in the order of a hash
    rnd = random.Random(7)
    good = lambda: " ".join(rnd.choice(["rivers", "carry", "stones", "down", "to", "the", "sea", "while", "birds", "rest", "near", "old", "mills"]) for _ in range(40)) + "."
    bad = lambda: "BUY NOW!!! $$$ " * 16
    last = {r.id for r in spark.range(1000, 6000).orderBy(F.xxhash64("id", F.lit(1)).desc()).limit(60).collect()}
    rows = [(i, bad() if i in last or i < 200 and i % 2 else good(), "en", "small" if i in last else "large", 240, None) for i in [*range(200), *range(1000, 6000)]]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = quality.train(docs, spark.createDataFrame([(i, 1 - i % 2) for i in range(200)], "doc_id long, quality int"))
    found = quality.quality(docs, model).join(docs.select("doc_id", "source"), "doc_id").where("doc_id >= 1000").groupBy("source").agg(F.avg("metadata_score")).collect()
    score = dict(map(tuple, found))
    assert score["small"] < 0.2 and score["large"] > 0.5


def test_sketches_never_differ_in_more_bits_than_the_sets_in_shingles():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 400, size, dtype=np.uint64)) for size in (0, 1, 40, 300, 300, 900)]
    longs = np.stack([c.to_numpy() for c in near_duplicates.parity_sketches(sets)], 1).view(np.uint64)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            bits = int(np.bitwise_count(longs[i] ^ longs[j]).sum())
            assert bits <= len(np.setxor1d(a, b)) and (i != j or bits == 0)


def test_an_address_part_of_thousands_of_zeros_is_read():
    assert identifiers.fixed_formats("0" * 5000 + ".1.2.3")[0][0] == "ip"


def test_fixed_formats_equal_a_plain_search_and_take_linear_time():
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    random = np.random.default_rng(5)
    for _ in range(20_000):
        text = "".join(random.choice(list("a1_.@- "), 24, p=[0.15, 0.25, 0.05, 0.25, 0.15, 0.05, 0.1]))
        assert [m.span() for m in identifiers._emails(text)] == [m.span() for m in re.finditer(plain["email"], text)]
        assert [m.span() for m in identifiers.IP.finditer(text)] == [m.span() for m in re.finditer(plain["ip"], text)]
    begin = time.monotonic()
    assert identifiers.fixed_formats("1" * 1_000_000 + " a@b.example " + "x" * 1_000_000) == [("email", 1_000_001, 1_000_012)]
    assert time.monotonic() - begin < 10


def test_context_reaches_over_long_words():
    word = "w" * 500
    assert identifiers._pattern(f"the Key {word} \"A1", len(word) + 10) == f'key {word} "'
    assert identifiers._pattern(f"line\n{word} A1", len(word) + 6) == f"\n {word} "
    assert identifiers._pattern("A1", 0) is None


def test_archive_folders_on_object_stores():
    assert archives.arrow_uri("s3a://bucket/a://b") == "s3://bucket/a://b"
    assert archives.arrow_uri("file:///shared/a") == "file:///shared/a"
    assert archives.arrow_uri("file:/shared/a") == "file:/shared/a"


def test_tables_code_and_plain_containers_belong_to_the_article():
    main = ["Rivers of the north", "The river rises in the hills and runs to the sea.", "River name", "Length in km", "Long river", "300 km", "flow = rain - loss", "Some text in a plain container.", "The river in spring", "It floods each year when the snow melts."]
    h1, p, a, b, c, d, pre, div, caption, last = main
    page = f"""<html><head><title>Rivers</title></head><body><nav><ul><li><a href="#">Home page</a></li><li><a href="#">News</a></li></ul></nav>
    <article><h1>{h1}</h1><p>{p}</p><table><tr><th>{a}</th><th>{b}</th></tr><tr><td>{c}</td><td>{d}</td></tr></table><pre>{pre}</pre><div>{div}</div>
    <figure><img src="x"><figcaption>{caption}</figcaption></figure><p>{last}</p></article>
    <div class="sidebar"><h3>Related</h3><ul><li><a href="#">More rivers</a></li></ul></div><footer>&copy; 2020 Someone</footer></body></html>"""
    own = main_text.blocks(page)
    keep = main_text.fit([f"word{i}" for i in range(500)]).label([main_text.vectors(own)])[0]
    assert [text for (_, text, _), k in zip(own, keep, strict=True) if k] == main
