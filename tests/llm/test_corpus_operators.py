"""The corpus operators against plain versions, on small made-up rows."""

import hashlib
import os
import random
import sys
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(__file__))

import brute_force
from obralens.llm import chat_template, conversations, decontamination, jobs, language_id, minhash, packing, sharding, suffix_dedup, topk_search, url_filter, warc
from obralens.llm.bloom import bloom_filter
from obralens.sources.layers import new_run_dir

DOCS = "doc_id long, text string"


def made_up_docs(seed=3):
    """Texts of invented words: copies, near copies, shared passages, and odd
    rows (null, empty, blank, very short, one letter repeated)."""
    r = random.Random(seed)
    words = ["".join(r.choice("abcdefghijklmno") for _ in range(r.randint(2, 9))) for _ in range(3000)]
    text = lambda n: " ".join(r.choice(words) for _ in range(n))
    docs = [text(r.randint(5, 200)) for _ in range(60)]
    passage = text(40)
    docs += [f"{text(20)}\n{passage} {text(30)}" for _ in range(15)] + docs[:8]
    for d in docs[10:40]:
        parts = d.split()
        for _ in range(max(1, len(parts) // r.choice([25, 50, 100]))):
            parts[r.randrange(len(parts))] = r.choice(words)
        docs.append(" ".join(parts).title() if len(docs) % 2 else " ".join(parts))
    docs += [None, "", " \n\t ", "uno", "uno", "a" * 400, "b" * 250 + "c", "é" * 120 + passage + "é" * 60, "one two three four"]
    ids = r.sample(range(10_000), len(docs))
    return list(zip(ids, docs, strict=True))


@pytest.fixture(scope="module")
def docs():
    return made_up_docs()


@pytest.fixture(scope="module")
def frame(spark, docs):
    return spark.createDataFrame(docs, DOCS).repartition(5).cache()


def test_repeats(frame, docs):
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in suffix_dedup.find_repeats(frame).collect()}
    assert got == brute_force.without_repeats(docs)


def test_hot_anchors_and_full_buffers_change_nothing(frame, docs, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "HOT", 3)
    monkeypatch.setattr(suffix_dedup, "ROWS_AT_ONCE", 7)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in suffix_dedup.find_repeats(frame).collect()}
    assert got == brute_force.without_repeats(docs)


def test_cut_repeats_keeps_columns(spark):
    text = "x y " * 60
    rows = spark.createDataFrame([(1, "p" * 150, "a", 150), (2, "p" * 150, "b", 150), (3, None, "c", None), (4, text[:90], "d", 90)],
                                 "doc_id long, text string, ranges string, n_chars long")
    got = {r.doc_id: r for r in suffix_dedup.cut_repeats(rows).collect()}
    assert (got[1].text, got[1].n_chars) == ("p", 1)  # all later strings of the run start with the same 100 letters
    assert 2 not in got and got[3].text is None and got[4].text == text[:90] and got[4].ranges == "d"


def test_near_duplicates(frame, docs):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicates(frame).collect()}
    want = brute_force.near_duplicates(docs)
    assert got == want and len({c for _, c in want.values()}) < len(want) - 8


@pytest.mark.parametrize("block", [100, 10 ** 6])
def test_families_of_near_copies(spark, monkeypatch, block):
    # Made up: a text edited again and again; some versions are linked, most only with a few others.
    r = random.Random(block)
    words = [f"w{r.randrange(10 ** 6)}" for _ in range(300)]
    docs = []
    for i in range(150):
        edited = list(words if i % 3 else docs[-1][1].split() if docs else words)
        for _ in range(r.choice([1, 5, 9, 14])):
            edited[r.randrange(len(edited))] = f"e{r.randrange(10 ** 6)}"
        docs.append((i, " ".join(edited)))
    monkeypatch.setattr(minhash, "BLOCK", block * 30)
    got = {x.doc_id: (x.n_shingles, x.component_id) for x in minhash.near_duplicates(spark.createDataFrame(docs, DOCS).repartition(4)).collect()}
    want = brute_force.near_duplicates(docs)
    assert got == want and 10 < len({c for _, c in want.values()}) < 140


def test_bands_hardly_miss_a_pair_at_the_threshold():
    assert (1 - 0.75 ** minhash.ROWS) ** minhash.BANDS < 1e-6


def test_packing(frame, docs):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = [(-1, "Don't STOP <|endoftext|> ΑΣ İstanbul\u00a0x\ty 3,14 e\u0301 'll"), (-2, "word " * 9000)]
    rows = [tuple(r) for r in packing.pack_documents(frame.unionAll(frame.sparkSession.createDataFrame(odd, DOCS)), path).collect()]
    brute_force.token_pieces(docs + odd, Tokenizer.from_file(path), rows)


def test_best_fit_takes_the_tightest_window():
    places, used = packing.best_fit([(6, 1, 0), (7, 2, 0), (3, 3, 0), (4, 4, 0), (10, 5, 0)], 10)
    assert used == 3 and places[2][0] == places[1][0] and places[3][0] == places[0][0]


def test_top_k(spark):
    r = np.random.default_rng(5)
    vectors = [(i, r.integers(-3, 4, 4).tolist()) for i in range(300)] + [(300, None), (301, [1])]
    rows = spark.createDataFrame(vectors, "vec_id long, vector array<long>")
    got = {tuple(x) for x in topk_search.top_k(rows, rows.where("vec_id % 100 = 0"), 5, shard_rows=64, query_rows=2, block=8).collect()}
    want = set()
    for q in (0, 100, 200):
        best = sorted((-int(np.dot(v, vectors[q][1])), i) for i, v in vectors[:300] if i != q)[:5]
        want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    assert got == want


def test_archives_with_records_inside_payloads(spark):
    record = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    same = "é" * 600
    pages = [(1, "http://a/", "<p>"), (2, None, None), (3, "http://b/", record), (4, "x\r\ny", f"..{record}{record}WARC/1.1\r\n"), (5, "u", same), (9, "u", same), (7, "u", same)]
    path = os.path.join(new_run_dir(spark, "test"), "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), path, "page_id", "url", "html")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "150")  # cut records anywhere
    try:
        got = {r.record_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.read_archives(spark, path).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    for i, _, html in pages:
        data = (html or "").encode()
        kind = ("revisit", "<urn:page:9>") if i in (5, 7) else ("response", "")
        assert got[f"<urn:page:{i}>"] == (len(data), hashlib.sha1(data).hexdigest(), *kind)
    assert len(got) == len(pages)


def test_shards(spark):
    rows = spark.range(2000).select(F.col("id").alias("k")).unionAll(spark.createDataFrame([(None,), (5,)], "k long"))
    for shards in (1, 10, 200):
        got = sharding.assign_shards(rows, "k", shards, parts=7).collect()
        assert len(got) == 2002 and all(r.grown_shard in (r.shard, shards) for r in got)
        for s in range(shards):
            assert sorted(r.slot for r in got if r.shard == s) == list(range(sum(r.shard == s for r in got)))


def test_url_rules(spark):
    rules = spark.createDataFrame([("org/", "allow"), ("Bad.org/", "block"), ("bad.org/ok", "allow"), (None, "block")], "rule string, verdict string")
    urls = {1: "http://x.BAD.org/okay?q", 2: "https://bad.org/no#x", 3: "http://notbad.org/", 4: None, 5: "bad.org/", 6: "http://bad.org", 7: "ftp://org/a?b://c"}
    pages = spark.createDataFrame(list(urls.items()), "id long, u string")
    got = {r.id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules, "id", "u", "block").collect()}
    assert got == {1: ("x.bad.org", "/okay", "bad.org/ok", "allow"), 2: ("bad.org", "/no", "bad.org/", "block"), 3: ("notbad.org", "/", "org/", "allow"),
                   4: ("", "", None, "block"), 5: ("", "", None, "block"), 6: ("bad.org", "", None, "block"), 7: ("org", "/a", "org/", "allow")}


def test_each_listed_rule_gives_its_own_verdict(spark, scratch):
    # Made up: one address for each rule, and one that none fits.
    urls = {1: "http://a.org/x", 2: "http://www.example.org/es/x", 3: "http://example.org/en/12", 4: "http://example.org/en/2", 5: "http://b.com/fr/x",
            6: "http://b.com/de/x", 7: "http://b.net/"}
    spark.createDataFrame(list(urls.items()), "page_id long, url string").write.parquet(f"{scratch}/addresses/pages.parquet")
    got = {r.page_id: (r.rule, r.verdict) for r in jobs.url_verdicts(spark, f"{scratch}/addresses").collect()}
    assert got == {1: ("org/", "allow"), 2: ("example.org/es/", "block"), 3: ("example.org/en/1", "block"), 4: ("org/", "allow"),
                   5: ("com/fr/", "allow"), 6: ("com/de/", "block"), 7: (None, "allow")}


def test_reparameterised_questions(spark):
    question = "Tomorrow morning the baker Anna will sell 12 loaves for 3 dollars each and Anna keeps half of the 12 loaves"
    docs = spark.createDataFrame([
        (1, "Some words before it. " + question.replace("Anna", "Peter").replace("12", "250") + " and after"),
        (2, question.replace("12", "5", 1).replace("Anna", "Eva", 1)),  # the second half is a literal copy
        (3, "The baker will sell loaves tomorrow"), (4, None), (5, question)], DOCS)
    bench = spark.createDataFrame([(1, question), (2, None), (3, "too short")], "item_id long, text string")
    got = {r.doc_id: r.changed for r in decontamination.find_questions(docs, bench).collect()}
    assert got == {1: True, 2: True, 5: False}
    assert {r.doc_id for r in decontamination.drop_questions(docs, bench).collect()} == {3, 4}


def found_in(spark, item, *texts):
    """Which of ``texts`` hold ``item``, by position."""
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    return {r.doc_id for r in decontamination.find_questions(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()}


def test_replaced_values_may_meet_or_part(spark):
    say = "the girl {} picks {} ripe plums and later {} finds {} more plums so how many plums are left for {} after {} were eaten".format
    assert found_in(spark, say("Anna", 5, "Anna", 3, "Anna", 2), say("Eva", 4, "Eva", 4, "Eva", 1)) == {0}
    assert found_in(spark, say("Anna", 5, "Anna", 5, "Anna", 2), say("Eva", 3, "Eva", 4, "Eva", 1)) == {0}
    # every mention of the same two values is replaced by another one
    chance = "so {} gave {} to {} then {} lent {} to {} and {} sold {} to {}".format
    assert found_in(spark, chance(*["Anna", 3, "Anna"] * 3), chance("Eva", 1, "Bob", "Tim", 2, "Kim", "Jan", 4, "Lea")) == set()


def test_parts_of_long_questions(spark):
    r = random.Random(2)
    passage = ["".join(r.choice("abcdefgh") for _ in range(6)) for _ in range(300)]
    assert found_in(spark, " ".join(passage), " ".join(["so", *passage[100:160], "on"]), " ".join(passage[50:60])) == {0}


def test_a_repeated_phrase_is_one_window(spark):
    r = random.Random(4)
    words = ["".join(r.choice("abcdefgh") for _ in range(6)) for _ in range(57)]
    assert found_in(spark, " ".join(words), " and then ".join([" ".join(words[20:28])] * 20)) == set()


def test_questions_without_windows(spark):
    around = "He asked: {} Nobody knew.".format
    for item in ("What is the capital of France?", "Who wrote Hamlet?", "法国的首都是哪里？", "The Old Man And The Sea By Ernest Hemingway", "1 2 3 5 8 13 21 34 55"):
        assert found_in(spark, item, around(item), item.upper(), around(item[:-4]), None, "") == {0, 1}
    assert found_in(spark, "法国的首都是哪里？", "请问法国的首都是哪里呢") == {0}
    assert found_in(spark, "Paris", "We saw Paris in spring", "Where?\nParis\nYes") == {1}


def test_languages_held_out(spark):
    r = random.Random(1)
    parts = {"aa": ["ka", "lo", "mi", "ten"], "bb": ["sch", "ung", "ei", "pf"], "cc": ["çao", "ñez", "iu", "ra"]}
    say = lambda lang, n: " ".join("".join(r.choice(parts[lang]) for _ in range(3)) for _ in range(n))
    model = language_id.train(spark.createDataFrame([(say(x, 80), x) for x in parts for _ in range(10)] + [(None, "aa"), ("x", None)], "text string, lang string"))
    docs = [(i, say(x, n)) for i, (x, n) in enumerate([("aa", 30), ("bb", 2), ("cc", 400)])] + [(3, None), (4, " 12 !"), (5, say("aa", 60) + " " + say("bb", 40))]
    got = {r.doc_id: r for r in language_id.identify(spark.createDataFrame(docs, DOCS), model).collect()}
    assert [got[i].lang_pred for i in range(6)] == ["aa", "bb", "cc", "und", "und", "aa"]
    assert sorted(got[5].languages) == ["aa", "bb"] and abs(got[5].score - 0.6) < 0.1
    assert language_id.drop_unknown(spark.createDataFrame(docs, DOCS), model).count() == 4


def test_missing_languages_are_filled_in(spark):
    rows = [(1, "kalomi tenka lomi " * 20, "aa"), (2, "schung eipf ungsch " * 20, "bb"), (3, "eipf schung", None), (4, "12 !", None), (5, None, "aa")]
    docs = spark.createDataFrame(rows, DOCS + ", lang string")
    kept = lambda d: {r.doc_id: r.lang for r in language_id.drop_unknown(d, language_id.train(d)).collect()}
    assert kept(docs) == {1: "aa", 2: "bb", 3: "bb"}
    assert kept(docs.withColumn("lang", F.lit(None).cast("string"))) == {1: None, 2: None, 3: None}


def test_template_language():
    run = lambda source, *m: "".join(t for t, _ in chat_template.compile_template(source, ["<|e|>"])(m))
    assert run("{% for m in messages %}{% if loop.first %}^{% endif %}{{ m.a | escape }}{% if not loop.last %},{% endif %}{% endfor %}", {"a": "x"}, {"a": "<|e|>"}) == "^x,<\\|e|>"
    assert chat_template.fold(chat_template.parse("a{{ 'b' + 'c' }}{% if 'x' == 'y' %}no{% else %}d{% endif %}"), chat_template.Escaper(["<|e|>"])).body[0].value.startswith("abc")
    for bad in ("{{ open('x') }}", "{% for m in messages %}", "{% import os %}", "{{ m.__class__.x }}"):
        with pytest.raises(chat_template.TemplateError):
            chat_template.parse(bad)


def test_template_operators_bind_as_usual():
    run = lambda source, *m: "".join(t for t, _ in chat_template.compile_template(source, [])(m))
    said = "{% for m in messages %}{% if not m.role == 'user' %}{{ m.text }}{% endif %}{% endfor %}"
    assert run(said, {"role": "user", "text": "no"}, {"role": "assistant", "text": "yes"}) == "yes"
    assert run("{% if 'ab' == 'a' + 'b' %}1{% endif %}{% if not 'a' + 'b' != 'ab' %}2{% endif %}a{{ 'b' == 'b' }}") == "12aTrue"
    assert run("{% for m in messages %}{{ m.a == 'x' }}{% endfor %}", {"a": "x"}) == "True"
    for bad in ("{{ 'a' not }}", "{{ 'a' == not 'b' }}", "{{ + 'a' }}"):
        with pytest.raises(chat_template.TemplateError):
            chat_template.parse(bad)


def test_a_tokenizer_that_keeps_case_gives_its_own_ids(tmp_path):
    # Made up: a vocabulary of single letters, upper and lower case.
    from tokenizers import Tokenizer, models, pre_tokenizers
    letters = {c: i for i, c in enumerate(pre_tokenizers.ByteLevel.alphabet())}
    tokenizer = Tokenizer(models.BPE(vocab=letters, merges=[]))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    path = str(tmp_path / "letters.json")
    tokenizer.save(path)
    ids = np.frombuffer(packing.WordIds(path).encode("Hello hello"), "<u4").tolist()
    assert ids == tokenizer.encode("Hello hello").ids and ids[0] != ids[5]


def test_columns_may_have_any_name(spark):
    names = ("doc", "ranges", "_ranges", "dropped", "_dropped", "found", "_found", "component", "text_")
    text = " ".join(f"w{i * i}" for i in range(60))
    docs = spark.createDataFrame([(1, text, *names), (2, text, *names), (3, "other words " * 9, *names)], DOCS + "".join(f", {n} string" for n in names))
    bench = spark.createDataFrame([(1, "other words " * 9)], "item_id long, text string")
    for left, kept in ((suffix_dedup.cut_repeats(docs), {1, 3}), (minhash.drop_near_duplicates(docs), {1, 3}), (decontamination.drop_questions(docs, bench), {1, 2})):
        rows = left.collect()
        assert left.columns == docs.columns and {r.doc_id for r in rows} == kept and all(tuple(r)[2:] == names for r in rows)


@pytest.mark.parametrize("part_chars", [1, 1_000_000])
def test_conversations_come_back(spark, part_chars):
    # Made-up turns with control strings in odd places.
    turns = [(1, 0, "user", "<|end|><|start|>x<\\|end|>"), (1, 1, "assistant", "a<s>b</s>\\"), (2, 0, None, None), (2, 1, "assistant", "é"), (2, 2, "assistant", "")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in conversations.digest_conversations(conversations.format_conversations(rows, part_chars=part_chars)).collect()}
    for c in (1, 2):
        own = [(r or "", t or "") for i, _, r, t in turns if i == c]
        said = "".join(t for r, t in own if r == "assistant")
        assert (got[c].n_turns, got[c].loss_chars) == (len(own), len(said))
        assert got[c].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert got[c].loss_sha256 == hashlib.sha256(said.encode()).hexdigest()


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    model = language_id.train(none.withColumn("lang", F.lit(None).cast("string")))
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    rules = spark.createDataFrame([], "rule string, verdict string")
    vectors = spark.createDataFrame([], "vec_id long, vector array<long>")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    for result in (suffix_dedup.find_repeats(none), minhash.near_duplicates(none), packing.pack_documents(none), language_id.identify(none, model),
                   sharding.assign_shards(none, "doc_id", 3), url_filter.judge_urls(pages, rules, "page_id", "url"), topk_search.top_k(vectors, vectors, 3),
                   decontamination.find_questions(none, none.withColumnRenamed("doc_id", "item_id")), conversations.format_conversations(turns)):
        assert result.count() == 0


def test_buckets_are_opened_without_a_join(spark):
    members = spark.createDataFrame([(b, d, d * 10) for b in (1, 2, 3) for d in (5, 6)] + [(4, 5, 50), (4, 7, 70), (9, 8, 80)], "bucket long, doc long, n long")
    opened = minhash._in_open_buckets(members, "doc")
    assert sorted(map(tuple, opened.collect())) == [(1, 5, 50), (1, 6, 60), (4, 5, 50), (4, 7, 70)]
    assert "Join" not in opened._jdf.queryExecution().toString()


def test_aligned_surroundings_need_little_memory():
    rows = 5000
    around = [bytes([i % 251]) * (suffix_dedup.LEAST + 60) for i in range(rows)]
    places = [[np.arange(rows)], [np.zeros(rows, np.int64)], [np.full(rows, 60)]]
    tracemalloc.start()
    repeated, _ = suffix_dedup._find(places, around)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert repeated.any() and peak < 8 * sum(map(len, around))


def test_a_bloom_filter_passes_all_that_is_wanted(spark):
    hashes = spark.range(10_000).select("id", F.xxhash64("id").alias("hash"))
    bloom, may_be_wanted = bloom_filter(hashes.where("id % 10 = 0").select("hash"))
    passed = {r.id for r in hashes.crossJoin(F.broadcast(bloom)).where(may_be_wanted(F.col("hash"))).collect()}
    assert passed >= set(range(0, 10_000, 10)) and len(passed) < 1100
