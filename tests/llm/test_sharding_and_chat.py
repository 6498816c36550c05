import hashlib

from pyspark.sql import functions as F

from kerbside.llm import chat, sharding


def test_every_row_has_one_slot_in_shards_of_equal_counts(odd_documents, tmp_path):
    docs = odd_documents.unionByName(odd_documents.limit(3))
    out = sharding.write_shards(docs, str(tmp_path / "shards"), shards=7, bucket_bytes=2000)
    rows = out.collect()
    assert sorted(str(tuple(r["record"])) for r in rows) == sorted(str(tuple(r)) for r in docs.collect())
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(slots) == 7 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    listed = sharding.shard_listing(out).where("text_crc32 = 0").collect()
    assert {r["size"] for r in listed} == {1}


def test_rows_with_one_key_spread_over_buckets(spark, tmp_path):
    docs = spark.createDataFrame([(7, f"text {i % 3}") for i in range(4000)], "doc_id long, text string")
    out = sharding.write_shards(docs, str(tmp_path / "shards"), shards=4, bucket_bytes=10_000)
    assert {r["shard"]: r["count"] for r in out.groupBy("shard").count().collect()} == dict.fromkeys(range(4), 1000)
    order = [r["text"] for r in out.where("shard = 0").orderBy("slot").select("record.text").collect()]
    assert order[:30] != sorted(order[:30]) and len(set(order)) == 3


def test_shards_of_no_rows(odd_documents, tmp_path):
    assert sharding.write_shards(odd_documents.limit(0), str(tmp_path / "none")).count() == 0


def test_texts_with_control_strings_come_back(spark):
    # texts made up to look like markers and their escapes
    texts = ["<|im_end|>", r"<\|im_end|> <\\|", "<", "<<|im_sep|>", None, "", "plain\n\n", "|>"]
    rows = spark.createDataFrame([(1, i, ("user", "assistant", "a<|im_sep|>b")[i % 3], t) for i, t in enumerate(texts)] + [(2, None, None, None)], "conv_id long, turn int, role string, text string")
    formatted = chat.format_turns(chat.turns_of_table(chat.gather_turns(rows), ["conv_id"]))
    back = {r["conv_id"]: [tuple(t) for t in r["t"]] for r in formatted.select("conv_id", chat.parse_formatted(F.col("formatted")).alias("t")).collect()}
    assert back == {1: [(("user", "assistant", "a<|im_sep|>b")[i % 3], t or "") for i, t in enumerate(texts)], 2: [("", "")]}
    digest = {r["conv_id"]: r for r in chat.formatted_digest(formatted).collect()}
    learnt = "".join(t or "" for i, t in enumerate(texts) if i % 3 == 1)
    assert (digest[1]["loss_chars"], digest[1]["loss_sha256"]) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())


def test_layouts_are_told_by_their_field_paths(spark):
    records = [
        ('{"messages":[{"role":"user","content":"q"},{"role":"assistant","content":null}]}', "messages", [("user", "q"), ("assistant", "")]),
        ('{"response":"r","prompt":"p"}', "prompt_response", [("user", "p"), ("assistant", "r")]),
        ('{"conversations":[{"from":"human","value":"h"},{"from":"gpt","value":"g"}]}', "conversations", [("user", "h"), ("assistant", "g")]),
        ('{"other":1}', None, None),
        ("not json", None, None),
        (None, None, None),
    ]
    got = chat.turns_of_json(spark.createDataFrame([(r[0],) for r in records], "record string")).collect()
    assert [(r["record"], r["layout"], r["turns"] and [tuple(t) for t in r["turns"]]) for r in got] == records
