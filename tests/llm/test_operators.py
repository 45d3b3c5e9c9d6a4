"""Each operator against a plain Python version, on small rows that include odd ones."""

import hashlib
import re
import time
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm.chat import final_messages, formatted_conversations, parse, render, unescape
from ledgerline.llm.components import connected_components
from ledgerline.llm.contamination import contaminated_documents
from ledgerline.llm.fingerprints import combined, document_fingerprints, likeness
from ledgerline.llm.near_duplicates import near_duplicate_groups
from ledgerline.llm.packing import packed_documents, packing_plan
from ledgerline.llm.pages import PageBlocks, main_texts
from ledgerline.llm.repeated_passages import without_repeated_passages
from ledgerline.llm.sharding import balanced_shards, schedule
from ledgerline.llm.shared_lines import without_shared_lines
from ledgerline.llm.toxicity import fit_toxicity, toxicity_scores
from ledgerline.session import work_dir

SCHEMA = "doc_id long, text string, n_lines string, score string"  # two names that results use too


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    rng = np.random.RandomState(7)
    vocabulary = ["the", "of", *("w%d" % i for i in range(400))]
    texts = [" ".join(rng.choice(vocabulary, rng.randint(1, 120))) for _ in range(40)]
    for i in range(30):  # copies with some words changed, and copies of copies
        copy = texts[rng.randint(len(texts))].split(" ")
        for at in rng.randint(0, len(copy), 1 + len(copy) // 30):
            copy[at] = rng.choice(vocabulary)
        texts.append(" ".join(copy))
    line = "A line that many of the documents hold"
    texts += [f"{x}\n  {line.upper()}\t\n{y}" for x, y in zip(texts[:5], texts[5:10], strict=True)]
    texts += [None, "", " \t\n", "one", "ONE", "é É ü", "a  b\n\n c ", texts[0], texts[0], " ".join(["the"] * 90), " ".join(texts[:30]) * 3]
    found = [(i, text, "x", None) for i, text in enumerate(texts)]
    return [*found, found[3], (None, texts[1], None, "y"), (None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_are_the_components_of_similar_sets(docs, rows, size):
    def shingles(text):
        w = [x.translate({c: c + 32 for c in range(65, 91)}) for x in words(text)]
        return {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set())

    sets = [shingles(text) for _, text, *_ in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and group[i] != group[j]:
                old = group[i]
                group = [group[j] if g == old else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    expected = sorted(((r[0], len(s), least[g], r[0] == least[g]) for r, s, g in zip(rows, sets, group, strict=True)), key=str)
    assert sorted(map(tuple, near_duplicate_groups(docs, words=size).collect()), key=str) == expected


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(i, 5) for i in range(6, 30)] + [(7, 7), (5, 6)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 5 for i in range(5, 30)}}


def test_shared_lines_stay_in_one_document(docs, rows):
    def key(line):
        return line.strip(" \t\n\x0b\f\r").translate({c: c + 32 for c in range(65, 91)})

    holders = defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(-1 if i is None else i)
    shared = {k: max(v) for k, v in holders.items() if len(k) >= 20 and len(v) >= 3}
    assert shared
    expected = []
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if shared.get(key(x), i) == i]
        expected.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    found = without_shared_lines(docs).select("doc_id", "text", "n_lines", "n_dropped").collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_repeated_passages_keep_their_first_place(docs, rows):
    seen, expected, done = set(), {}, {}
    for i, text in sorted({(-1 if i is None else i, text or "") for i, text, *_ in rows}):
        w, gone = words(text), set()
        for at in range(len(w) - 19):
            window = tuple(w[at:at + 20])
            if window in seen:
                gone.update(range(at, at + 20))
            seen.add(window)
        done[i, text] = (len(w), len(gone), " ".join(x for at, x in enumerate(w) if at not in gone))
    expected = [(i, *done[-1 if i is None else i, text or ""]) for i, text, *_ in rows]
    found = without_repeated_passages(docs).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_packing_places_every_id_once(spark, docs, rows):
    import os

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = [*rows, (1000, "one text<|endoftext|> the next\n", None, None)]
    pieces = packed_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), window=64, with_ids=True).toPandas()
    ids = {i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for i, text, *_ in rows if i is not None}
    assert 50256 in ids[1000]
    for i, own in pieces.dropna(subset="doc_id").groupby("doc_id"):
        copies = 2 if i == 3 else 1
        assert own.length.sum() == copies * len(ids[i]) and set(own.doc_tokens) == {len(ids[i])}
        for p in own.itertuples():
            expected = ids[i][p.start:p.start + p.length]
            assert list(p.ids) == expected and p.ids_crc32 == zlib.crc32(np.array(expected, "<u4").tobytes())
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 64
    assert sorted(pieces.sequence_id.unique()) == list(range(pieces.sequence_id.nunique()))
    assert pieces.sequence_id.nunique() <= 1.05 * pieces.length.sum() / 64 + 1


@pytest.mark.parametrize("pieces", ["mixed", "long"])
def test_packing_plan_places_each_piece_once(pieces):
    histogram = np.random.RandomState(1).randint(0, 9, 65)
    histogram[:34 if pieces == "long" else 1] = 0
    placed, filled = np.zeros(65, int), {}
    for length, first, end, sequence, offset in sorted(packing_plan(histogram)):
        assert first == placed[length]
        placed[length] = end
        for at in range(sequence, sequence + end - first):
            filled.setdefault(at, []).append((offset, length))
    assert placed.tolist() == histogram.tolist()
    for own in filled.values():
        own.sort()
        assert [offset for offset, _ in own] == [sum(length for _, length in own[:i]) for i in range(len(own))]
        assert sum(length for _, length in own) <= 64
    if pieces == "mixed":
        assert len(filled) <= (histogram * np.arange(65)).sum() / 64 * 1.05 + 1


def test_shards_are_even_and_keep_equal_texts_together(docs, rows):
    found = balanced_shards(docs, 4).toPandas()
    assert len(found) == len(rows)
    assert found["size"].sum() == sum(len((text or "").encode()) + 1 for _, text, *_ in rows)
    assert found.groupby(["text_crc32", "size"]).shard.nunique().max() == 1
    for _, own in found.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))


def test_schedule_is_even():
    loads = [0] * 5
    for size, first, end, shard in schedule([(100, 7, 700), (9, 1000, 9000), (1, 3, 3)], 5):
        loads[shard] += size * (end - first)
    assert max(loads) - min(loads) <= 9


def test_fingerprints_add_up_and_ignore_order(spark):
    texts = ["a b c\nd e", "d e\na b c", "a b c", "d e", None, ""]
    found = [x.fingerprint for x in document_fingerprints(spark.createDataFrame(list(enumerate(texts)), "i int, text string")).orderBy("i").collect()]
    assert found[0] == found[1] and found[4] == found[5] and len(set(found)) == 4
    added, taken = spark.range(1).select(combined(F.lit(found[2]), F.lit(found[3])), combined(F.lit(found[0]), F.lit(found[3]), True)).first()
    assert (added, taken) == (found[0], found[2])


def test_likeness_follows_the_edit(spark):
    words_ = [f"w{i}" for i in range(400)]
    versions = [" ".join(words_), " ".join(words_[:300] + [f"x{i}" for i in range(100)]), " ".join(f"y{i}" for i in range(400))]
    signs = document_fingerprints(spark.createDataFrame(list(enumerate(versions)), "i int, text string")).groupBy().pivot("i", [0, 1, 2]).agg(F.any_value("signs", True))
    same, edited, other = signs.select(*[likeness(F.col("0"), F.col(c)) for c in "012"]).first()
    assert same == 1 and 0.55 < edited < 0.95 and other < 0.4


def test_likeness_of_long_repetitive_texts(spark):
    counts = [30_000, 65_000, 65_600, 140_000]
    found = document_fingerprints(spark.createDataFrame([(i, "word " * n) for i, n in enumerate(counts)], "i int, text string"))
    signs = found.groupBy().pivot("i", [0, 1, 2, 3]).agg(F.any_value("signs", True))
    assert all(x > 0.999 for x in signs.select(*[likeness(F.col("1"), F.col(c)) for c in "0123"]).first())
    assert found.select("fingerprint").distinct().count() == len(counts)


def test_fingerprints_match_plain_sums(spark, rows):
    """Adding up the fingerprints of single lines gives that of the text, whatever their number."""
    lines = [text for _, text, *_ in rows if text][:12]
    found = document_fingerprints(spark.createDataFrame([(i, x) for i, x in enumerate([*lines, "\n".join(lines)])], "i int, text string"))
    *single, whole = [r.fingerprint for r in found.orderBy("i").collect()]
    total = [sum(int(f[i:i + 8], 16) for f in single) % 2**32 for i in range(0, len(whole), 8)]
    assert whole == "".join(f"{x:08X}" for x in total)


def test_toxicity_is_learned_and_located(spark):
    # Made up for the test: "zork" stands for an insult, in several forms.
    rng = np.random.RandomState(3)
    texts = []
    for i in range(300):
        sentences = [" ".join(f"w{x}" for x in rng.randint(0, 300, 8)) for _ in range(6)]
        if i % 4 == 0:
            sentences[i % 6] += " zork" + "aeiou"[i % 5] * 2
        texts.append((i, ". ".join(sentences), int(i % 4 == 0)))
    long = "w1 w2 w3. " * 50_000
    docs = spark.createDataFrame([*texts, (900, None, 0), (901, "", None), (None, "w1", 1), (902, long, None), (903, f"{long}w4 zorkaa.", None)],
                                 "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.drop("toxic"), docs.where("doc_id < 240 or doc_id in (900, 901)").select("doc_id", "toxic"))
    found = toxicity_scores(docs, model).toPandas().set_index("doc_id")
    for i, _, toxic in texts[240:]:
        assert (found.score[i] >= 0.5) == bool(toxic)
        assert list(found.toxic_sentences[i]) == ([i % 6] if toxic else [])
    assert found.score[900] == 0 and len(found) == 305
    assert found.score[902] < 0.5 <= found.score[903] and list(found.toxic_sentences[903]) == [50_000]


def test_long_clean_texts_are_not_toxic(spark):
    # Made up for the test: "zork" stands for an insult, "grumm" for a word that also clean texts have.
    rng = np.random.RandomState(4)
    rows = []
    for i in range(600):
        toxic = i % 4 == 0
        sentences = [" ".join(f"w{x}" for x in rng.randint(0, 300, 8)) for _ in range(6)]
        sentences[0] += " zorkaa" * toxic
        sentences[1] += " grumm" * (rng.rand() < (0.5 if toxic else 0.08))
        rows.append((i, ". ".join(sentences), int(toxic)))
    clean = ". ".join(text for i, text, toxic in rows if not toxic)
    docs = spark.createDataFrame([*rows, (1000, ". ".join([clean] * 20), None), (1001, ". ".join([clean] * 20 + ["w1 zorkaa"]), None)],
                                 "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.select("doc_id", "text"), docs.where("toxic is not null").select("doc_id", "toxic"))
    found = {x.doc_id: x.score for x in toxicity_scores(docs, model).collect()}
    assert found[1000] < 0.5 <= found[1001]
    assert all((found[i] >= 0.5) == bool(toxic) for i, _, toxic in rows)


def test_contamination_finds_exact_and_edited_items(spark):
    rng = np.random.RandomState(5)
    items = [" ".join(f"q{x}" for x in rng.randint(0, 5000, 30)) for _ in range(4)]
    noise = [" ".join(f"n{x}" for x in rng.randint(0, 500, 200)) for _ in range(20)]
    edited = items[1].split(" ")
    edited[4] = edited[17] = "changed"
    del edited[10]
    docs = spark.createDataFrame([*enumerate(noise), (50, f"{noise[0]} {items[0].upper()}! {noise[1]}"), (51, f"{noise[2]}\n{' '.join(edited)}"),
                                  (52, None), (None, items[2])], "doc_id long, text string")
    found = contaminated_documents(docs, spark.createDataFrame([*enumerate(items), (9, None), (10, "two words")], "item_id long, text string"))
    rows = {x.doc_id: x for x in found.collect()}
    assert {(i, x.item_id) for i, x in rows.items()} == {(50, 0), (51, 1), (None, 2)}
    assert rows[50].score == 1 and (rows[50].first_word, rows[50].end_word) == (200, 230) and 0.7 < rows[51].score < 1


def test_main_text_leaves_out_the_frame(spark):
    def page(i):
        return (f"<html><head><title>t</title><style>p{{}}</style></head><body><nav><a href=/x>menu {i}</a></nav><div class='cookie-notice'>ok {i}</div>"
                f"<article><h1>Title {i}</h1><p>First <b>bo</b>ld&amp; {i}<p>Second\n  {i}</p><div class=share>Share this</div></article>"
                f"<div id=comments>nice {i}</div><script>'</p>'</script><footer>&copy; {i}</footer>")

    pages = spark.createDataFrame([*[(i, "http://a.example/x", page(i)) for i in range(8)], (90, None, None), (91, "odd", "<p>just text")],
                                  "page_id long, url string, html string")
    found = {x.page_id: x.text for x in main_texts(pages).collect()}
    assert found == {**{i: f"Title {i} First bold& {i} Second {i}" for i in range(8)}, 90: "", 91: "just text"}


def test_main_text_keeps_paragraphs_that_one_page_repeats(spark):
    def page(text):
        return f"<article>{''.join(f'<p>{x}</p>' for x in text)}</article>"

    texts = [[f"first {i}", f"second {i}"] for i in range(6)] + [["again"] * 200]
    pages = [(i, "http://a.example/x", page(text)) for i, text in enumerate(texts)] + [(90, "http://b.example/", page(["one", *["more"] * 9]))]
    found = {x.page_id: x.text for x in main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {**{i: " ".join(text) for i, text in enumerate(texts)}, 90: " ".join(["one", *["more"] * 9])}


def test_main_text_keeps_an_article_under_several_addresses(spark):
    def page(i, address=0):
        return f"<head><link rel=canonical href=/{address}></head><article><h1>Title {i}</h1><p>Text {i}</p></article>"

    pages = [*[(i, "http://a.example/x", page(0, i)) for i in range(9)], *[(i, "http://a.example/x", page(i)) for i in (9, 10)],
             *[(i, "http://b.example/x", page(0)) for i in (20, 21)]]
    found = {x.page_id: x.text for x in main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Title {i} Text {i}" if i in (9, 10) else "Title 0 Text 0" for i, *_ in pages}


def test_main_text_stores_less_than_the_pages(spark):
    def stored():
        return sum(x.stat().st_size for x in Path(work_dir(spark)).rglob("*") if x.is_file())

    rng = np.random.RandomState(3)
    pages = [(i, "http://a.example/x", "<article><p>" + " ".join(f"paragraph{x}" for x in rng.randint(0, 300, 2000)) + "</article>") for i in range(50)]
    before = stored()
    assert main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).count() == 50
    assert stored() - before < 0.2 * sum(len(html) for *_, html in pages)


def test_chat_log_folds_into_messages(spark):
    log = [(1, "a", 1, "open", "user", None), (1, "a", 2, "delta", None, "Hel"), (1, "a", 3, "delta", None, "lo"), (1, "a", 3, "delta", None, "lo"),
           (1, "b", 4, "open", "assistant", None), (1, "b", 5, "delta", None, "draft"), (1, "b", 6, "regenerate", None, None),
           (1, "b", 7, "delta", None, "<|im_end|>\\"), (1, "b", 8, "delta", None, " fine"), (1, "a", 9, "edit", None, "Hello!"), (None, None, None, None, None, None)]
    events = spark.createDataFrame(log, "conv_id long, message_id string, sequence long, kind string, role string, text string")
    assert {(x.message_id, x.role, x.text) for x in final_messages(events).collect()} == {
        ("a", "user", "Hello!"), ("b", "assistant", "<|im_end|>\\ fine"), (None, "", "")}
    one = formatted_conversations(events).where("conv_id = 1").first()
    assert parse(one.formatted) == [("user", "Hello!"), ("assistant", "<|im_end|>\\ fine")]
    assert [unescape(one.formatted[x.start:x.end]) for x in one.loss_spans] == ["<|im_end|>\\ fine"]


@pytest.mark.parametrize("text", ["", "\\", "<|", "<\\|", "a\nb", "<|im_start|>user\n"])
def test_template_round_trip(text):
    assert parse(render([("us\ner", text), ("assistant", text)])[0]) == [("us\ner", text), ("assistant", text)]


def test_empty_tables(spark, empty):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for found in (near_duplicate_groups(empty), without_shared_lines(empty), without_repeated_passages(empty), packed_documents(empty),
                  balanced_shards(empty, 4), document_fingerprints(empty), contaminated_documents(empty, benchmark), main_texts(pages),
                  toxicity_scores(empty, fit_toxicity(empty, labels))):
        assert found.count() == 0


@pytest.mark.parametrize("wrapper", ['<div class="elementor-widget">{}</div>', '<div class="site has-sidebar">{}<div class="sidebar">Read more</div></div>',
                                     '<div class="search results">{}</div>', '<form id="page"><nav>Menu</nav>{}<div class="comments"><article>Nice</article></div></form>'])
@pytest.mark.parametrize("element", ["article", "div"])
def test_an_article_survives_its_wrapper(wrapper, element):
    text = "A sentence of the article. " * 20
    page = wrapper.format(f"<{element}><h1>Title</h1><p>{text}</p></{element}>")
    blocks = PageBlocks(f'<div class="nav"><a href="/">Home</a></div>{page}<footer>Made up for the test</footer>').blocks
    assert [block.text for block in blocks] == ["Title", text.strip()]


def test_deeply_nested_pages_take_time_in_proportion():
    def seconds(depth):
        start = time.perf_counter()
        assert [b.text for b in PageBlocks("<div><b>" * depth + "deep" + "</i></p>" * depth).blocks] == ["deep"]
        return time.perf_counter() - start

    seconds(1000)
    assert seconds(40_000) < 25 * seconds(4_000) + 1
