"""The corpus operators against brute force, round trips and held-out rows, on small invented texts."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import (byte_pairs, components, host_reputation, language_id, main_text, packing, phrase_fingerprints,
                         quality_classifier, quality_rules, queries, repeated_text, simhash)

WORDS = ["ba", "lo", "mira", "tesk", "ondu", "prel", "sa", "viko", "narr", "ulm"]
# Invented rows: NULL, empty, blank, very short, repeated, symbols, several scripts and one long text.
ODD = [None, "", " \n\t ", "x", "x", "a\r\n\n b", "#$% &&& |", "ßüé 漢字 🙂", "lo " * 3000, "ba lo mira tesk ondu prel sa viko narr ulm " * 3]


def invented(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


@pytest.fixture(scope="module")
def documents(spark):
    """Odd rows and invented prose, with a passage shared by many, a column that clashes and a row without an id."""
    texts = ODD + [invented(i, 30 + i) + (" " + invented(7, 40) if i % 3 == 0 else "") for i in range(60)]
    rows = [(i, text, "mine", "mine") for i, text in enumerate(texts)] + [(None, invented(7, 40), "mine", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, repeats string")


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def by_id(frame):
    return {row["doc_id"]: row for row in frame.collect()}


def test_fingerprints_tell_shared_text(documents):
    a, b = invented(1, 800), invented(2, 800)
    half = a[: len(a) // 2] + b[len(b) // 2 :]
    prints = [phrase_fingerprints.fingerprint(text) for text in (a, half, "".join(map(chr, range(300, 1300))))]
    assert phrase_fingerprints.likeness(prints[0], prints[1]) > phrase_fingerprints.likeness(prints[0], phrase_fingerprints.fingerprint(b))
    assert phrase_fingerprints.likeness(prints[0], prints[2]) == 0
    assert phrase_fingerprints.likeness("", "") == 1 and phrase_fingerprints.likeness("", prints[0]) == 0
    found = by_id(phrase_fingerprints.with_fingerprints(documents.select("doc_id", "text"), {"text": "print"}))
    assert found[0]["print"] == found[1]["print"] == "" and found[3]["print"] == found[4]["print"] != ""


def test_phrases_are_the_shortest_new_strings():
    text = invented(3, 300)
    ends = phrase_fingerprints.phrase_ends(text)
    phrases = [text[start:end] for start, end in zip([0, *ends], ends)]
    assert "".join(phrases) == text
    for at, phrase in enumerate(phrases[:-1]):
        assert phrase not in phrases[:at] and (len(phrase) == 1 or phrase[:-1] in phrases[:at])


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_quality_ledger_equals_direct_counts(documents):
    judged = quality_rules.ledger(documents)
    for row in judged.collect():
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == counted(row["text"])
    kept = {row["doc_id"] for row in judged.where(quality_rules.passes("v1")).collect()}
    assert 40 in kept and not kept & set(range(10))
    without = {row["rule"]: row["kept_without"] for row in quality_rules.ablations(judged, "base").collect()}
    assert without["few_words"] == judged.where("n_words < 20 and 100 * n_repeat_words <= 30 * n_words").count()


def test_each_document_names_the_rule_that_alone_drops_it(spark, data_root):
    judged = queries.judge_documents(spark, f"{data_root}/sf0.01").cache()
    found = Counter(row["kept_without"] for row in judged.where("kept_without is not null").collect())
    totals = {row["rule"]: row["kept_without"] for row in quality_rules.ablations(judged, "v1").collect()}
    assert found and found == Counter(totals)
    for row in judged.collect():
        broken = [rule for bit, rule in enumerate(quality_rules.RULES) if row["failed"] >> bit & 1]
        assert row["kept_without"] == (broken[0] if len(broken) == 1 else None)


PAGE = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body class="has-sidebar">
<div class="top">{site} since 1990</div><nav><a href="/">Home</a></nav><!-- note --><{main}><h1>Head</h1>
<p>One &amp; <b>two<br>three<p>shared words</p><div class="comments">nice</div></{main}><footer>&copy;</footer>"""


ARTICLE = "<article><h1>News</h1><p>Story</p></article>"


@pytest.mark.parametrize("page, text", [
    (ARTICLE + '<aside class="sidebar"><article>More</article></aside>', "News Story"),
    (ARTICLE + '<section class="comments"><article>Nice</article></section>', "News Story"),
    (f'<div class="layout sidebar-right">{ARTICLE}</div>', "News Story"),
    ("<html><head><title>Site</title><meta charset=utf-8><body><p>Story</p></body></html>", "Story"),
    ("<head><link rel=x>Story", "Story"),
    ("<title>Site</title><p>Story</p>", "Story"),
    ("<form><header>Site</header><h1>News</h1><p>Story</p><footer>Imprint</footer></form>", "News Story"),
    ("<p>Story</p><form><label>Your mail</label></form>", "Story"),
    ('<div class="has-sidebar"><p>Story</p><div class="sidebar-left">More</div></div>', "Story"),
    ('<article><p class="share-price">12.30</p><p class="notice">Cookies!</p></article>', "12.30"),
    ('<div class="menu">Home</div>', ""),
])
def test_main_text_of_common_layouts(page, text):
    assert main_text.main_text(page) == text


def test_pages_per_host_are_counted_as_in_a_plain_loop(spark):
    blocks = [f"<div><p>Block {n}</p></div>" for n in range(6)]
    pages = [(page, f"http://h{page % 2}.org/{page}", f"<p>Text {page % 9}</p>" + "".join(block for n, block in enumerate(blocks) if page % (n + 2) == 0))
             for page in range(40)]
    surroundings: dict[tuple, set] = {}  # of each block on each host: the rest of the pages that have it
    for page, _, html in pages:
        for block in blocks:
            if block in html:
                surroundings.setdefault((page % 2, block), set()).add(html.replace(block, ""))
    expected = {}
    for page, _, html in pages:
        for block in blocks:
            if len(surroundings.get((page % 2, block), ())) >= main_text.MIN_PAGES:
                html = html.replace(block, "")
        expected[page] = " ".join(html.replace("<", " <").replace(">", "> ").replace("<p>", "").replace("</p>", "").replace("<div>", "").replace("</div>", "").split())
    assert len({*expected.values()}) > 9 and any("Block" in text for text in expected.values())
    found = main_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {row["page_id"]: row["text"] for row in found.collect()} == expected


def test_main_text_drops_markup_and_site_template(spark):
    pages = [(i, f"https://h{i % 2}.example/{i}", PAGE.format(site=f"Site {i % 2}", main="article" if i < 20 else "section") + f"<p>Page {i}") for i in range(40)]
    pages += [(40, None, None), (41, "x", ""), (42, "x", "<p>plain"), (42, "x", "<p>plain"), (43, "https://h0.example/", "<div>" * 3000 + "deep")]
    found = [tuple(row) for row in main_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string")).select("page_id", "text").collect()]
    texts = dict(found)
    assert len(found) == len(pages) and texts[3] == "Head One & two three shared words"
    assert "since 1990" not in texts[30] and texts[30] == "Page 30" and texts[40] == texts[41] == "" and texts[42] == "plain" and texts[43] == "deep"


def test_copies_keep_their_text_and_rare_template_goes(spark):
    """An invented host: copies of two articles, and pages of which one in ten has a block that isn't marked."""
    pages = [f"<div>Site</div><article><h1>Copy</h1><div>Shared {i % 2}</div></article><p>Seen {i} times" for i in range(40)]
    pages += ["<div>Site</div><div><p>Twin</div>"] * 40
    pages += [f"<div>Site</div><p>Story {i}</p>" + "<div>Call us</div>" * (i % 10 == 0) for i in range(100)]
    rows = [(i, f"https://one.example/{i}", page) for i, page in enumerate(pages)]
    texts = {row["page_id"]: row["text"] for row in main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [texts[i] for i in range(80)] == ["Copy Shared 0", "Copy Shared 1"] * 20 + ["Twin"] * 40
    assert [texts[i] for i in range(80, 180)] == [f"Story {i}" for i in range(100)]


def test_template_within_articles_is_containers_only(spark):
    """Invented articles that share a box, a heading and a sentence: only the box is the site's."""
    page = "<article><h1>News</h1><p>Story {}</p><p>More soon.</p><div>Write to us</div></article>"
    rows = [(i, "https://one.example/", page.format(i)) for i in range(8)]
    found = main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {row["page_id"]: row["text"] for row in found} == {i: f"News Story {i} More soon." for i in range(8)}
    assert main_text.main_text(page.format(0)) == "News Story 0 More soon. Write to us"


def test_byte_pairs_equal_the_tokenizer_library(documents, ranks_path):
    ranks = byte_pairs.read_ranks(ranks_path)
    theirs = tiktoken.Encoding("theirs", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    ours = byte_pairs.BytePairCodec(ranks)
    for text in ["a" * 5000, " " * 99, "ab" * 700, "<|endoftext|>", "".join(random.Random(4).choices("etaoiß漢", k=4000))]:
        assert ours.encode(text) == theirs.encode_ordinary(text)
    for row in byte_pairs.encode(documents, ranks_path).join(documents, "doc_id").collect():
        assert row["ids"] == theirs.encode_ordinary(row["text"] or "") and bytes(row["decoded"]) == (row["text"] or "").encode()


def test_packing_places_every_token_once(documents, ranks_path):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces = packing.pack(documents.where("doc_id is not null"), ranks_path, end_token=1, capacity=64).collect()
    windows, texts = {}, {}
    for piece in sorted(pieces, key=lambda piece: (piece["sequence_id"], piece["offset"])):
        assert piece["offset"] == windows.get(piece["sequence_id"], 0)
        windows[piece["sequence_id"]] = piece["offset"] + piece["length"]
        texts.setdefault(piece["doc_id"], []).append((piece["start"], np.frombuffer(piece["ids"], "<u4").tolist()))
    assert max(windows.values()) <= 64 and sum(windows.values()) > 0.9 * 64 * len(windows)
    for row in documents.where("doc_id is not null").collect():
        ids = [token for _, part in sorted(texts[row["doc_id"]]) for token in part]
        assert ids == [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1]


def components_by_force(links):
    parent = {}
    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent if root(x) != x}


def test_components_equal_union_find(spark):
    chance = random.Random(5)
    links = [(i, i + 1) for i in range(0, 60)] + [(chance.randrange(100, 400), chance.randrange(100, 400)) for _ in range(160)]
    links = [(a, b) for a, b in links if a != b]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b")
    assert {row["node"]: row["component"] for row in found.collect()} == components_by_force(links)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_simhash_links_equal_all_pairs(spark, distance):
    """Half of the fingerprints crowd around one value, so both ways of searching are used."""
    chance = random.Random(distance)
    values = {0}
    while len(values) < 400:
        value = 0 if len(values) < 200 else chance.getrandbits(3) * 0x0101010101010101
        for _ in range(chance.randrange(5)):
            value ^= 1 << chance.randrange(64)
        values.add(value)
    values = sorted(values)
    signed = [(value - (1 << 64) if value >> 63 else value, node) for node, value in enumerate(values)]
    found = simhash.links(spark.createDataFrame(signed, "fingerprint long, node long"), distance)
    pairs = [(a, b) for b in range(len(values)) for a in range(b) if (values[a] ^ values[b]).bit_count() <= distance]
    assert components_by_force([(row["a"], row["b"]) for row in found.collect()]) == components_by_force(pairs)


def test_near_duplicates_of_odd_rows(documents):
    rows = simhash.near_duplicates(documents).collect()
    assert len(rows) == documents.count()
    found = {row["doc_id"]: row for row in rows}
    assert found[0]["fingerprint"] == found[1]["fingerprint"] == 0 and found[2]["component_id"] == 0
    assert found[3]["component_id"] == found[4]["component_id"] == 3
    assert simhash.near_duplicates(documents.limit(0)).count() == 0


def test_repeated_text_equals_direct_search(documents):
    rows = documents.where("doc_id is not null").drop("repeats").withColumn("repeats", F.lit("mine"))
    found, seen = by_id(repeated_text.find_repeats(rows)), set()
    for key in sorted(found):
        data = (found[key]["text"] or "").encode()
        windows = [data[i : i + 50] for i in range(len(data) - 49)]
        covered = {j for i, window in enumerate(windows) if window in seen for j in range(i, i + 50)}
        seen.update(windows)
        assert {j for start, end in found[key]["repeats"] for j in range(start, end)} == covered
    assert repeated_text.find_repeats(documents.limit(0)).count() == 0
    assert repeated_text.find_repeats(documents).count() == documents.count()


def test_cutting_keeps_whole_characters():
    text = "aé漢b"
    for start in range(8):
        for end in range(start, 8):
            kept = repeated_text.whole_characters(text, [(start, end)])
            assert kept == "".join(c for c, (i, j) in zip(text, ((0, 1), (1, 3), (3, 6), (6, 7))) if i < start or j > end)


def test_url_rules_and_reputation(spark):
    rules = {"com/": "allow", "shop.com/x/": "block", "www.shop.com/x/": "allow"}
    urls = ["https://Shop.com/x/1?q", "http://www.shop.com/x/", "http://a.shop.com/y", "http://shop.com", "http://notcom/", None, "no address", "http://bad.net/#a", "http://good.net/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([("bad.net", True)] * 40 + [("good.net", False)] * 40 + [("few.net", True), ("", True), (None, None)], "host string, bad boolean")
    found = {row["page_id"]: row for row in host_reputation.judge(pages, outcomes, rules).collect()}
    assert [found[i]["rule"] for i in range(9)] == ["shop.com/x/", "www.shop.com/x/", "com/", None, None, None, None, None, None]
    assert [found[i]["verdict"] for i in range(9)] == ["block", "allow", "allow", "allow", "allow", "allow", "allow", "block", "allow"]
    assert (found[0]["host"], found[0]["path"], found[3]["path"], found[6]["host"]) == ("shop.com", "/x/1", "", "")
    bounds = {row["host"]: row["bad_share_bound"] for row in host_reputation.reputations(outcomes).collect()}
    assert bounds["few.net"] < 0.5 < bounds["bad.net"]


def test_hosts_without_labelled_pages_are_judged_by_their_surroundings(spark):
    """Invented hosts: a bad and a good domain, a suffix whose domains are all bad, and a domain with a single bad page."""
    counts = {f"{name}.bad.net": (19, 1) for name in "abcd"} | {f"{name}.good.net": (0, 20) for name in "abcd"} \
        | {f"www.d{i}.zip": (20, 0) for i in range(9)} | {f"www.d{i}.org": (0, 20) for i in range(20)} | {"www.thin.org": (1, 0)}
    rows = [(host, bad) for host, (poor, fine) in counts.items() for bad in [True] * poor + [False] * fine]
    expected = {"new.bad.net": "block", "new.good.net": "allow", "new.thin.org": "allow", "www.new.zip": "block", "www.new.org": "allow", "www.new.info": "allow"}
    pages = spark.createDataFrame([(host, f"https://{host}/1") for host in expected], "page_id string, url string")
    found = host_reputation.judge(pages, spark.createDataFrame(rows, "host string, bad boolean"), {}).collect()
    assert {row["page_id"]: row["verdict"] for row in found} == expected
    assert all(row["bad_share_bound"] < row["bad_share"] for row in found)
    unknown = host_reputation.judge(pages, spark.createDataFrame([], "host string, bad boolean"), {})
    assert unknown.where("verdict = 'allow'").count() == len(expected)


def test_languages_of_held_out_texts(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    languages = language_id.learn(documents.where("doc_id % 4 != 2"))
    found = documents.where("doc_id % 4 = 2").select("lang", language_id.identify(F.col("text"), languages)["language"].alias("found")).collect()
    assert sum(row["lang"] == row["found"] for row in found) > 0.97 * len(found)
    odd = spark.createDataFrame([(None,), ("",), ("12 !",), ("\u00b2 \u00bd \u2460",)], "text string").select(language_id.identify(F.col("text"), languages).alias("f"))
    assert {tuple(row["f"]) for row in odd.collect()} == {("und", 0.0)}
    assert language_id.learn(documents.limit(0)) == {}


def test_text_vectors_equal_direct_sums(monkeypatch):
    """Each n-gram bound and added one by one; pieces of a long text overlap in nothing but a space."""
    def direct(text):
        total, padded = np.zeros(language_id.DIMENSIONS), f" {text} "
        for at in range(len(padded) - 2):
            total += np.prod([np.roll(language_id._letter(ord(letter)), place) for place, letter in enumerate(padded[at : at + 3])], axis=0)
        return total
    texts = [invented(i, 40) for i in range(5)] + ["a", "", None]
    found = language_id.Profiler().vectors(texts)
    for text, vector in zip(texts, found):
        expected = direct(text) if text else np.zeros(language_id.DIMENSIONS)
        assert np.allclose(vector, expected / max(np.linalg.norm(expected), 1))
    monkeypatch.setattr(language_id, "STRETCH", 4)
    monkeypatch.setattr(language_id, "GRAMS", 3)
    expected = direct("abc") + direct("defg")
    assert np.allclose(language_id.Profiler().vector("abc defg"), expected / np.linalg.norm(expected))


def test_languages_without_common_letters_are_nearly_at_right_angles():
    """Chance likeness shrinks with the length of the vectors; close calls need it below a thirtieth."""
    chance = random.Random(6)
    alphabets = [[chr(0x4E00 + 20 * i + letter) for letter in range(20)] for i in range(60)]
    vectors = np.array([language_id.Profiler().vector("".join(chance.choices(letters, k=400))) for letters in alphabets])
    cosines = (vectors @ vectors.T)[np.triu_indices(len(vectors), 1)]
    assert np.sqrt(np.mean(cosines ** 2)) < 1 / 30


def test_classifier_on_held_out_labels(spark, data_root):
    documents, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    classifiers = quality_classifier.train(documents, labels.where("doc_id % 3 != 0"))
    judged = quality_classifier.score(documents, classifiers).join(labels.where("doc_id % 3 = 0"), "doc_id").select("quality", "toxic", "kept").collect()
    clean = [row["kept"] for row in judged if row["quality"] == 1 and row["toxic"] == 0]
    poor = [row["kept"] for row in judged if row["quality"] == 0]
    toxic = [row["kept"] for row in judged if row["toxic"] == 1]
    assert np.mean(clean) > 0.98 and np.mean(poor) < 0.06 and np.mean(toxic) < 0.15
    nothing = quality_classifier.train(documents, labels.limit(0))
    odd = spark.createDataFrame([(1, None), (1, "")], "doc_id long, text string")
    assert nothing == {} and quality_classifier.score(odd, nothing).where("kept").count() == 2


def test_pipeline_stages_keep_columns_and_take_effect(spark, data_root):
    import corpus_pipeline
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns({"failed": F.lit("mine"), "_repeats": F.lit("mine")})
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.materialize(stage(spark, docs, folder), "stage")
        assert after.columns == docs.columns and 0 < after.count() <= before
        docs, before = after, after.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == before
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_lessons_cover_all_unlabelled_documents(spark):
    """Sums over partitions equal direct sums over every unlabelled document."""
    texts = [invented(i, 30) + (" good" * 3 if i % 2 else " BAD !! !!") for i in range(400)]
    documents = spark.createDataFrame([(i, text, f"s{i % 3}") for i, text in enumerate(texts)], "doc_id long, text string, source string")
    rows = [(quality_classifier.content(text), quality_classifier.metadata(text, [f"source=s{i % 3}"])) for i, text in enumerate(texts)]
    words, measures, wanted = [row[0] for row in rows], np.array([row[1] for row in rows]), np.arange(400) % 2.0
    part, nothing = np.arange(100), quality_classifier.Lesson()
    views = (quality_classifier.ContentView.train([words[at] for at in part], wanted[part], nothing),
             quality_classifier.MetadataView.train(measures[part], wanted[part], nothing))
    stored = spark.createDataFrame([(bytearray(own.tobytes()), bytearray(row.tobytes())) for own, row in zip(words, measures)], "words binary, measures binary")
    for_content, for_metadata = quality_classifier._teach(stored.repartition(5), {"quality": views})["quality"]
    certain = np.log(quality_classifier.SURE / (1 - quality_classifier.SURE))
    by_content, by_metadata = views[0].scores(words), views[1].score(measures)
    assert for_content.documents == (abs(by_metadata) > certain).sum() > 300 and len(for_content.words)
    sure = abs(by_content) > certain
    x = np.column_stack([views[1].rows(measures[sure]), np.ones(sure.sum())])
    assert for_metadata.documents == sure.sum() > 300
    assert np.allclose(for_metadata.slope, x.T @ (1 / (1 + np.exp(-by_metadata[sure])) - (by_content[sure] > 0)))
    assert quality_classifier.train(documents, documents.selectExpr("doc_id", "doc_id % 2 AS quality", "NULL AS toxic").where("doc_id < 100")).keys() == {"quality"}
