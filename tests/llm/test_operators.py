"""Each operator on small rows made up for the tests, odd ones included, against a plain Python version."""

import random
import re

from pyspark.sql import functions as F

import corpus_pipeline
from hirelens.llm import (decontamination, exact_dedup, jaccard_join, main_text, mixture, preferences,
                          secret_filter, toxicity, warc)
from hirelens.llm.components import connected_components

random.seed(3)
VOCABULARY = ["".join(random.choices("abcdefghij", k=random.randint(2, 7))) for _ in range(400)]


def words(n):
    return " ".join(random.choices(VOCABULARY, k=n))


def test_exact_dedup_checks_full_texts(spark, scratch_dir):
    texts = ["a", "b", "a", None, "", "c", "a", "A"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.repartition(3).write.parquet(f"{scratch_dir}/d.parquet")
    want = {0: (6, 3), 1: (1, 1), 2: (6, 3), 3: (4, 2), 4: (4, 2), 5: (5, 1), 6: (6, 3), 7: (7, 1)}
    for digest in (exact_dedup.sha256_hex, lambda text: F.lit("same")):  # the second one always clashes
        got = exact_dedup.deduplicate(spark, f"{scratch_dir}/d.parquet", digest, max_bytes_per_trigger=1).collect()
        assert {r.doc_id: (r.keep_id, r.group_size) for r in got} == want
        assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def linked_by_brute_force(texts):
    """Shingle count and smallest linked text of each text, from comparing all pairs."""
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[i:i + 3]) for i in range(len(w) - 2)} or ({tuple(w)} if w else set()))
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets) if a and b and 100 * len(a & b) >= 90 * len(a | b)]
    root = list(range(len(sets)))
    for _ in sets:
        for i, j in links:
            root[i] = root[j] = min(root[i], root[j])
    return {i: (len(s), root[i]) for i, s in enumerate(sets)}


def linked_by_blocks(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.jaccard_components(docs).collect()}


def test_jaccard_components_match_brute_force(spark):
    texts = [None, "", " \t", "one", "ONE", "one two", "one two three"]
    for _ in range(12):
        base = words(random.randint(30, 150)).split()
        for _ in range(5):
            copy = list(base)
            for _ in range(random.randint(0, 3)):
                copy[random.randrange(len(copy))] = random.choice(VOCABULARY)
            texts.append(" ".join(copy))
    for _ in range(3):  # long texts on both sides of the limit
        base = words(900).split()
        for edits in (0, 8, 13, 16, 19, 40):
            copy = list(base)
            for at in random.sample(range(900), edits):
                copy[at] = random.choice(VOCABULARY)
            texts.append(" ".join(copy))
    assert linked_by_blocks(spark, texts) == linked_by_brute_force(texts)


def test_jaccard_in_cut_up_blocks_and_on_both_sides_of_the_map_limit(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", 4)
    texts = []
    for length in (60, 2030, 2050, 2070):
        base = words(length).split()
        for k in range(12):
            copy = list(base)
            for at in random.sample(range(length), length * k // 400):
                copy[at] = random.choice(VOCABULARY)
            texts.append(" ".join(copy[:length - k]))
    got = linked_by_blocks(spark, texts)
    assert got == linked_by_brute_force(texts)
    assert {n > jaccard_join.HUGE for n, _ in got.values()} == {False, True}


def test_benchmark_items_are_found(spark):
    item, other = words(40), words(30)
    near = item.split()
    near[2] = "changed"
    docs = [(1, f"{words(20)}\n{item.upper()}. {words(9)}"), (2, words(300)), (3, None), (4, ""),
            (5, " ".join(near)), (6, f"{words(2000)} {other.replace(' ', ',  ')}"), (None, item)]
    bench = [(10, item), (11, other), (12, None), (13, "too short")]
    got = decontamination.find_benchmark_items(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(bench, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(1, 10), (5, 10), (6, 11), (None, 10)}


def test_pipeline_tells_rows_apart_without_ids(spark, scratch_dir):
    item, first, second = words(40), words(60), words(60)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    texts = [(None, first), (None, first), (7, f"{first} end"), (7, second), (None, f"{words(9)} {item}"), (None, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    unique = corpus_pipeline.remove_near_duplicates(spark, docs, scratch_dir)
    clean = corpus_pipeline.remove_benchmark_leaks(spark, docs, scratch_dir)
    assert sorted(map(str, (r.text for r in unique.collect()))) == sorted(map(str, (first, second, texts[4][1], None)))
    assert sorted(map(str, (r.text for r in clean.collect()))) == sorted(str(t) for _, t in texts if t != texts[4][1])


def test_mixture_meets_its_targets(spark):
    rows = [(i, f"s{i % 5}" if i % 5 else None, words(random.randint(1, 30)), "x") for i in range(2000)]
    rows += [(2000, "s1", None, "x"), (2001, "tiny", "one word", "x"), (2002, "none", "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, target string")
    got = mixture.mix_sources(docs).collect()
    assert len(got) == len(rows)
    for source in {r.source for r in got}:
        mine = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 30
        assert mine[0].source_size == sum(r.size for r in mine) and mine[0].target <= 3 * mine[0].source_size
    assert max(r.copies for r in got) <= 3
    assert sorted(map(str, got)) == sorted(map(str, mixture.mix_sources(docs.repartition(5)).collect()))


def test_mixture_fills_up_behind_a_document_that_does_not_fit(spark):
    sizes = [4000, 3900, 3000] + [random.randint(1, 60) for _ in range(1500)]
    rows = [(i, source, " ".join(["w"] * n)) for source in "ab" for i, n in enumerate(sizes)]
    rows += [(i, "b", "") for i in range(300, 340)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    for seed in range(4):
        # Quality weights far below 1 must not change how near the targets are.
        got = mixture.mix_sources(docs, F.lit(0.01), seed=seed).collect()
        for source in "ab":
            mine = [r for r in got if r.source == source]
            assert abs(sum(r.taken for r in mine) - mine[0].target) <= 60
        assert max(r.copies for r in got) <= 3


def test_preferences_share_the_longest_prefix(spark):
    schema = "pair_id long, turn long, role string, text string, prompt string"
    chosen = [(1, 0, "user", "hi", ""), (1, 1, "assistant", "good", ""), (2, 0, "user", None, ""), (2, 0, "user", None, ""), (3, 0, None, "x", "")]
    rejected = [(1, 0, "user", "hi", ""), (1, 1, "assistant", "bad", ""), (1, 2, "user", "why", ""), (2, 0, "user", None, "")]
    got = {r.pair_id: r for r in preferences.format_preferences(
        spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema)).collect()}
    assert got[1].prompt == "<|user|>\nhi<|end|>\n" and got[1].prompt_turns == 1
    assert [(s.text, s.train) for s in got[1].chosen] == [("<|assistant|>\n", False), ("good<|end|>\n", True)]
    assert [s.train for s in got[1].rejected] == [False, True, False, False]
    assert got[2].prompt_turns == 1 and got[2].chosen == [] and got[3].rejected == []


def test_main_text(spark):
    page = ("<html><head><title>t</title><script>var a='<p>x</p>'</script></head><body><nav><li>menu</nav><article><h1>A &amp;\n B"
            "</h1><p><b>one<br>two<p>three 3 < 4</p><div class='comments'><p>first!</div></article><footer>f</footer>")
    plain = "<body><div id=x>same on all</div><p>text {}</p></body>"
    rows = [(0, "http://a/1", page), (1, None, None), (2, "bad url", "")] + [(i, f"http://b/{i}", plain.format(i)) for i in range(3, 12)]
    got = {r.page_id: r for r in main_text.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0].text == "A & B\none two\nthree 3 < 4"
    assert (got[1].text, got[2].text, got[2].n_chars) == ("", "", 0)
    assert got[7].text == "text 7"


def test_main_text_keeps_articles_in_layout_classes():
    def kept(page):
        return [text for *_, inside, noise, text in main_text.page_blocks(page) if inside and not noise]

    assert kept("<body class='single no-sidebar'><article class='post has-comments'><p>a</article>") == ["a"]
    assert kept("<body class=search><div class='elementor-widget'><div class=widget><article class=related><p>a</article>") == ["a"]
    assert kept("<form id=login><div class=modal><main class=promo><p>a<div class=comments-area><p>b</div></main></form>") == ["a"]
    assert kept("<article><div class='elementor-widget no-ads'><p>a</div><div class=comments><article>b</article></div>") == ["a"]


def test_main_text_beside_self_closed_and_custom_elements():
    def kept(page):
        return [text for *_, noise, text in main_text.page_blocks(page) if not noise]

    assert kept("<article><p>a <svg/>b<svg viewBox='0 0 1 1' />c<p>d</article>") == ["a bc", "d"]
    assert kept("<p>a<svg class=x><path d='M0'/>no</svg>b") == ["ab"]
    assert kept("<title-bar><p>a</title-bar><button-group>b</button-group><button>no</button>") == ["ab"]
    for name in ("comment-section", "user-comments", "disqus_thread", "ad-slot", "ad-container", "sidebar-left", "alert-warning"):
        assert kept(f"<p>a<div class='box {name}'><p>no</div><p>b") == ["a", "b"]


def test_main_text_of_small_sites(spark):
    page = "<body><div class=top>same on all</div><div class=text><p>text of page {}</div>"
    rows = [(i, f"http://a/{i}", page.format(i)) for i in range(3)] + [(3, "http://b/", page.format(3))]
    rows = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, branch string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(rows).collect()}
    assert got == {0: "text of page 0", 1: "text of page 1", 2: "text of page 2", 3: "same on all\ntext of page 3"}
    assert main_text.extract_main_text(rows.limit(0)).collect() == []


def test_main_text_of_copied_pages(spark):
    page = "<article><h1>{0}</h1><div class=text><p>{1}</p></div><div class=more>Read more</div></article>"
    many = [page.format("copy", "the same long text")] * 60 + [page.format(i, f"long text {i} of its own") for i in range(8)]
    rows = [(i, "http://a/", page.format("copy", "the same long text")) for i in range(5)]
    rows += [(i, "http://b/", html) for i, html in enumerate(many, 5)]
    rows += [(i, "http://c/", page.format(i, "one long text under many titles")) for i in range(73, 83)]
    got = {r.page_id: r.text for r in main_text.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0] == "copy\nthe same long text\nRead more"
    assert got[5] == "copy\nthe same long text" and got[67] == "2\nlong text 2 of its own"
    assert got[75] == "75\none long text under many titles"


def test_main_text_drops_a_menu_that_names_the_page(spark):
    menu = "".join(f"<li>{entry}" for entry in ("Home", "Jobs", "Teams", "Places", "Contact"))
    page = "<body><div class=top><ul>{1}<li>Page {0}</ul></div><div class=text><p>A longer text about {0}{2}</div>"
    rows = [(i, "http://a/", page.format(i, menu, "<p>more" * (i % 3))) for i in range(20)]
    got = {r.page_id: r.text for r in main_text.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: "\n".join([f"A longer text about {i}"] + ["more"] * (i % 3)) for i in range(20)}


def test_assigned_values_are_candidates_whatever_their_form(spark):
    # Credentials made up for this test.
    text = "password=hunter, DB_PASSWORD: 'p@ss w!rd'\napi_key = \"abcdefghijklmnopqrst\" token=x! and 0123456789abcdef0 other"
    docs = spark.createDataFrame([(i, None, f"{text} plain") for i in range(3)], "doc_id long, path string, text string")
    words, transitions = secret_filter.word_statistics(docs)
    assert "plain" in words and transitions.shape == (28, 28)
    got = secret_filter.find_candidates(docs.limit(1), words, transitions).collect()
    assert [r.value for r in got] == ["hunter", "p@ss w!rd", "abcdefghijklmnopqrst", "x!", "0123456789abcdef0"]
    assert all(text[r.start:].startswith(r.value) for r in got)


def test_warc_round_trip(spark, scratch_dir):
    pages = ["<p>a</p>", "é\r\n\r\nWARC/1.1\r\n", "<p>a</p>", None, ""]
    docs = spark.createDataFrame([(i, f"http://x/{i} y", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    warc.write_warc(docs, f"{scratch_dir}/w")
    got = {r.page_id: r for r in warc.read_captures(spark, f"{scratch_dir}/w").collect()}
    assert {i: (r.response.record_type, r.refers_to) for i, r in got.items()} == {
        0: ("response", None), 1: ("response", None), 2: ("revisit", 0), 3: ("response", None), 4: ("revisit", 3)}
    for i, page in enumerate(pages):
        payload = (page or "").encode()
        assert got[i].response.payload_bytes == len(payload)
        assert got[i].response.payload_digest == warc.payload_digest(payload)
        assert got[i].response.record_type == "revisit" or got[i].response.payload == payload.decode()
        assert got[i].request.record_id and got[i].metadata.record_id


def test_warc_files_are_cut_by_size_and_read_piece_by_piece(spark, scratch_dir, monkeypatch):
    pages = [(i, f"http://x/{i}", f"{i} " * 500) for i in range(40)] + [(None, None, "0 " * 500), (40, "http://x/", "0 " * 500)]
    docs = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    monkeypatch.setattr(warc, "FILE_BYTES", 10_000)
    monkeypatch.setattr(warc, "ROWS_BYTES", 3_000)
    warc.write_warc(docs, f"{scratch_dir}/w")
    assert spark.read.format("binaryFile").load(f"{scratch_dir}/w").count() >= 5
    got = {r.page_id: r for r in warc.read_captures(spark, f"{scratch_dir}/w").collect()}
    assert len(got) == 42 and got[40].refers_to == 0 and got[39].response.payload == "39 " * 500
    warc.write_warc(docs.limit(0), f"{scratch_dir}/none")
    assert warc.read_captures(spark, f"{scratch_dir}/none").count() == 0


def test_toxicity_on_held_out_texts(spark):
    # Made-up insults built on two invented stems, some with an ending never seen in training.
    def row(i, toxic, endings):
        text = words(random.randint(20, 60)).split()
        for _ in range(2 * toxic):
            text.insert(random.randrange(len(text)), random.choice(["zworx", "qulvump"]) + random.choice(endings))
        return i, " ".join(text), toxic
    train = [row(i, i % 4 == 0, ["", "en", "ity", "os"]) for i in range(600)]
    long = ("x " * 7000, "y" * 50)
    docs = spark.createDataFrame([(i, t) for i, t, _ in train] + [(700, long[0]), (701, long[1]), (702, None), (None, "a")],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(y)) for i, _, y in train] + [(700, 0), (701, 0), (702, 1), (703, 1), (None, 1)],
                                   "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    test = [row(i, i % 2, ["ag", "", "im"]) for i in range(100)] + [
        (100, None, 0), (101, "", 0), (102, words(9) + " z w o r x " + words(9) + " q u l v u m p", 1)]
    got = toxicity.score_toxicity(spark.createDataFrame(test, "doc_id long, text string, score int"), model).collect()
    right = sum(r.predicted == test[r.doc_id][2] for r in got)
    assert right >= 0.9 * len(test)
    assert all(0 <= r.score <= 1 for r in got)
    assert [r.predicted for r in got[-3:]] == [0, 0, 1]  # the last one spells its insults with spaces


def test_jaccard_keeps_texts_of_a_shared_doc_id_apart(spark):
    first, second = words(80), words(90)
    rows = [(1, first), (1, second), (2, f"{first} end"), (3, f"{second} end"), (4, words(50))]
    got = jaccard_join.jaccard_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(1, 1), (1, 1), (2, 1), (3, 1), (4, 4)]


def test_secret_forest_on_held_out_findings(spark):
    # Credentials and look-alikes made up for this test.
    def row(i, secret):
        value = "".join(random.choices("0123456789abcdef", k=32))
        line = f'token = "{value}"' if secret else f"checksum md5 {value}"
        return i, "s", [value] if secret else [], f"{words(20)}\n{line}\n{words(10)}"
    schema = "doc_id long, path string, secrets array<string>, text string"
    train = spark.createDataFrame([row(i, i % 2) for i in range(120)] + [(None, None, None, None), (200, None, None, "")], schema)
    test = [row(i, i % 3 == 0) for i in range(60)]
    held_out = spark.createDataFrame(test, schema)
    got = secret_filter.find_secrets(held_out, secret_filter.fit(train, trees=10)).collect()
    assert sum(r.is_secret == (r.value in test[r.doc_id][2]) for r in got) >= 0.95 * len(got) and len(got) >= 60

    harmless = spark.createDataFrame([row(i, False) for i in range(40)], schema)
    for labelled in (harmless, harmless.limit(0)):
        found = secret_filter.find_secrets(held_out, secret_filter.fit(labelled, trees=3))
        assert found.count() >= 60 and found.where("is_secret").count() == 0


def test_jaccard_tries_few_pairs_of_many_near_copies(spark, monkeypatch):
    tried = []

    def counted(df, name, materialise=jaccard_join.materialise):
        out = materialise(df, name)
        tried.extend([out.count()] if name == "possible-links" else [])
        return out
    monkeypatch.setattr(jaccard_join, "materialise", counted)
    base, texts = words(150).split(), []
    for _ in range(300):
        copy = list(base)
        for at in random.sample(range(len(base)), 2):
            copy[at] = random.choice(VOCABULARY)
        texts.append(" ".join(copy))
    assert linked_by_blocks(spark, texts) == linked_by_brute_force(texts)
    assert sum(tried) < len(texts)


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(10, 40)]
    star = [(5, i) for i in range(100, 120)]
    for edges in ([], star, chain + star, [(b, a) for a, b in chain] + [(7, 7), (3, 40), (3, 40)]):
        root = {v: v for edge in edges if edge[0] != edge[1] for v in edge}
        for _ in root:
            for a, b in edges:
                if a != b:
                    root[a] = root[b] = min(root[a], root[b])
        got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
        assert sorted(map(tuple, got)) == sorted(root.items())
