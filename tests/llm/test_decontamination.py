import random

import numpy as np

from curato.llm import decontamination


def plain_alignment(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            table[i][j] = max(0, table[i - 1][j - 1] + (1 if a[i - 1] == b[j - 1] else -1),
                              table[i - 1][j] - 1, table[i][j - 1] - 1)
    return max(map(max, table))


def test_alignment_equals_the_full_table():
    rng = np.random.default_rng(7)
    for _ in range(200):
        a, b = rng.integers(0, 4, rng.integers(1, 15)), rng.integers(0, 4, rng.integers(1, 25))
        score, first, last = decontamination.align(a, b)
        assert score == plain_alignment(a, b)
        assert score == 0 or score == plain_alignment(a, b[first:last + 1])


def found(spark, documents, texts, items, **options):
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    return {(r["doc_id"], r["item_id"]): r for r in
            decontamination.benchmark_passages(documents(texts), benchmark, **options).collect()}


def test_verbatim_and_edited_copies_are_found_and_others_left(spark, documents):
    rng = random.Random(8)
    vocabulary = [f"w{i}é" for i in range(3000)]
    draw = lambda k: rng.choices(vocabulary, k=k)
    items = [draw(k) for k in (15, 30, 59, 40, 25)]
    edited = [w if i % 6 else "changed" for i, w in enumerate(items[1])]
    shortened = items[2][:20] + items[2][24:]
    texts = [None, "", "one", " ".join(draw(20000)),
             " ".join(draw(90) + items[0]), " ".join(items[0]).upper().replace(" ", ", "),
             " ".join(draw(33) + edited + draw(5)), " ".join(draw(70) + shortened + draw(80) + items[3]),
             " ".join(items[4][:8] + draw(50))]
    benchmark = [" ".join(i) for i in items] + [None, "", "too short to tell"]
    expected = {(4, 0), (5, 0), (6, 1), (7, 2), (7, 3)}
    rows = found(spark, documents, texts, benchmark)
    assert set(rows) == expected
    assert rows[4, 0]["score"] == 1 and rows[4, 0]["passage"] == " ".join(items[0])
    assert (rows[4, 0]["first_word"], rows[4, 0]["last_word"]) == (90, 104)
    assert set(found(spark, documents, texts, benchmark, block_words=50)) == expected


def test_long_quotations_from_longer_items_are_found(spark, documents):
    rng = random.Random(18)
    draw = lambda k: rng.choices([f"w{i}" for i in range(3000)], k=k)
    long, medium, common = draw(300), draw(59), draw(40) + ["the"] * 3 + [f"c{i % 4}" for i in range(30)]
    texts = [" ".join(draw(50) + long[100:240] + draw(50)), " ".join(draw(9) + medium[20:45] + draw(70)),
             " ".join(draw(30) + medium[:12] + draw(30)), " ".join(draw(20) + common[45:65] + draw(20)),
             " ".join(f"c{i}" for i in range(4)) + " c3 c2 c1 c0" * 2000]
    rows = found(spark, documents, texts, [" ".join(i) for i in (long, medium, common)])
    assert set(rows) == {(0, 0), (1, 1), (3, 2)}
    assert (rows[0, 0]["first_word"], rows[0, 0]["last_word"], rows[0, 0]["passage_score"]) == (50, 189, 1)
    assert rows[0, 0]["score"] == 140 / 300 and rows[1, 1]["score"] == 25 / 59


def test_short_items_and_scripts_without_spaces(spark, documents):
    # Questions made up for the test.
    chinese, thai = "水在标准大气压下的沸点是多少摄氏度？", "เมืองหลวงของประเทศไทยคือเมืองอะไร"
    items = ["Who wrote Hamlet?", "who wrote hamlet", "Why?", "?!", "最高的山？", chinese, thai, "法国的首都是哪一个城市"]
    texts = ["They asked: who wrote  HAMLET, and when", "who then wrote Hamlet", "nobody knows why, or why not",
             "问题：世界上最高的山，在哪里", "我们知道。" + chinese[:-1] + "，请回答", "ถาม " + thai + " ตอบ", "最高山的", "", None, "法国的首都是很美的"]
    rows = found(spark, documents, texts, items)
    assert set(rows) == {(0, 0), (0, 1), (3, 4), (4, 5), (5, 6)}
    assert all(r["score"] == r["passage_score"] == 1 for r in rows.values())
    assert (rows[0, 0]["first_word"], rows[0, 0]["last_word"], rows[0, 0]["passage"]) == (2, 4, "who wrote hamlet")
    assert set(found(spark, documents, texts, items[:5])) == {(0, 0), (0, 1), (3, 4)}


def test_edited_short_questions_are_found_and_common_words_reported(spark, documents, caplog):
    # Questions made up for the test, among random words.
    rng = random.Random(19)
    common = "what is the of in a to and".split()
    noise = [" ".join(rng.choice(common) if rng.random() < 0.5 else f"w{rng.randrange(2000)}" for _ in range(300))
             for _ in range(60)]
    items = ["What is the boiling point of tungsten?", "the", "what is the", "tungsten melts", "w5"]
    texts = ["what is the exact boiling point of tungsten", "what is the boiling point of wolfram",
             "is the point of boiling tungsten", "tungsten melts late", "what is the matter"]
    with caplog.at_level("WARNING", logger=decontamination.__name__):
        assert set(found(spark, documents, texts + noise, items)) == {(0, 0), (1, 0), (3, 3)}
    assert "3 benchmark items" in caplog.text and "[1, 2, 4]" in caplog.text


def test_pairs_equal_brute_force(spark, documents):
    rng = random.Random(20)
    draw = lambda k: [f"w{rng.randrange(400)}" for _ in range(k)]
    items = [draw(rng.randrange(4, 25)) for _ in range(25)]
    texts = []
    for _ in range(80):
        copy = list(rng.choice(items))
        for _ in range(rng.randrange(5)):
            copy[rng.randrange(len(copy))] = draw(1)[0]
        texts.append(draw(rng.randrange(30)) + copy + draw(rng.randrange(30)))
    triples = lambda words: set(zip(words, words[1:], words[2:]))
    expected = {(t, i) for t, text in enumerate(texts) for i, item in enumerate(items)
                if triples(text) & triples(item)
                and plain_alignment(item, text) >= max(len(item) / 2, min(len(item) - 2, 4), 3)}
    assert 40 < len(expected) < 80
    assert set(found(spark, documents, [" ".join(t) for t in texts], [" ".join(i) for i in items],
                     min_words=100)) == expected


def test_passage_shared_by_all_documents_and_empty_tables(spark, documents):
    passage = " ".join(f"p{i}" for i in range(20))
    assert len(found(spark, documents, [f"x{i} {passage}" for i in range(50)], [passage])) == 50
    assert found(spark, documents, [passage], []) == {}
    empty = documents([passage]).limit(0)
    benchmark = spark.createDataFrame([(1, passage)], "item_id int, text string")
    assert decontamination.benchmark_passages(empty, benchmark).collect() == []
