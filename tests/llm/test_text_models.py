"""Page text on small pages; quality and chat models on rows held out from them."""

from pyspark.sql import functions as F

from flarewatch.llm.chat import format_turns
from flarewatch.llm.html_text import extract_text, main_text
from flarewatch.llm.quality import score_documents
from flarewatch.sources.tables import read_table

PROSE = "The cat and the dog were on the mat, and it was a good day for all of them. "


def test_page_text():
    assert main_text(None) == main_text("") == main_text("<script>x</script>") == ""
    assert main_text("<p>A &amp;lt; b</p><p>c  d") == "A &lt; b c d"
    assert main_text(f"<nav>Home</nav><h1>Title</h1><p>{PROSE}</p><div class='ad'>{PROSE}</div><p>T<b>w</b>o</p>"
                     f"<section id=comments><p>{PROSE}</p></section>") == f"Title {PROSE.strip()} Two"
    assert main_text(f"<p>{PROSE}</p><article><header>Name</header>One<br>two<form>x</form></article>") == "Name One two"
    assert main_text(f"<ul><li><a href=x>{PROSE}</a></ul><p>{PROSE * 2}</p>") == (PROSE * 2).strip()


def test_main_text_outside_of_teaser_articles():
    teasers = "<article><h3><a href=x>Another page</a></h3>Read more</article>" * 3
    assert PROSE.strip() in main_text(f"<div><h1>Title</h1><p>{PROSE * 2}</p><p>{PROSE * 3}</p></div>{teasers}")
    assert main_text(f"<div><p>{PROSE}</p><p>{PROSE}</p></div>{teasers}").startswith(PROSE * 2)
    # Links and lists of names are judged in the same way inside an article.
    assert main_text(f"<article><p>{PROSE}</p><p><a href=x>{PROSE}</a></p></article>") == PROSE.strip()


def test_text_after_skipped_elements_without_end_tag():
    for start in ("<svg class='i'/>", "<svg>", "<button>", "<select><option>", "<object data=x>", "<canvas>"):
        assert main_text(f"<p>One {start}two</p><p>{PROSE}</p>") == f"One two {PROSE.strip()}"
    assert main_text(f"<button><p>{PROSE}</p><button>Send</button><p>End</p>") == f"{PROSE.strip()} End"
    assert main_text(f"<svg><title/><svg><text>x</text></svg>y</svg><p>{PROSE}</p>") == PROSE.strip()
    assert main_text(f"<p>{PROSE}</p><script>var a = '<p>x</p>'") == PROSE.strip()


def test_names_and_attributes_that_only_look_like_furniture():
    for start in ("<article class='post category-legal'>", "<div class='content has-sidebar'>", "<div class='layout no-comments'>",
                  "<section title='The hidden cost'>", "<div data-note=\"display: none\">", "<p title=don't>", "<main class=related>"):
        assert main_text(f"{start}<p>{PROSE * 2}</p><p>It's {PROSE}</p>") == f"{PROSE * 2}It's {PROSE}".strip(), start
    for start in ("<div hidden>", "<div style='color:red;display:none'>", "<div aria-hidden=true>", "<div class='x site-footer'>", "<div id=comments>",
                  "<div class='ad-slot'>", "<section role=navigation>"):
        assert main_text(f"<p>{PROSE * 2}</p>{start}<p>{PROSE * 3}</p></div></section>") == (PROSE * 2).strip(), start
    long = main_text("<p>" + PROSE * 20_000 + "</p>")
    assert len(long) == len(PROSE) * 20_000 - 1


def test_every_page_gets_a_text(spark, odd):
    pages = read_table(spark, odd, "pages").withColumn("main_text", F.lit(1))
    texts = extract_text(pages)
    assert texts.count() == pages.count()
    assert texts.filter("main_text IS NULL").count() == 0


def test_quality_on_held_out_documents(spark, sf001):
    docs, labels = read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels")
    held_out = F.col("doc_id") % 4 == 0
    scored = score_documents(docs, labels.filter(~held_out), columns=["doc_id"])
    assert scored.count() == docs.count()
    known = labels.filter(held_out).withColumnRenamed("quality", "good").join(scored, "doc_id")
    right = (F.col("quality") >= 0.5) == (F.col("good") == 1)
    assert known.agg(F.avg(right.cast("int"))).first()[0] > 0.9


def test_quality_without_labels_accepts_all(spark):
    docs = spark.createDataFrame([(1, None, None, None), (2, "a", "b", "")], "doc_id long, source string, lang string, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [r.accepted for r in score_documents(docs, labels).collect()] == [True, True]


def test_roles_without_markers_are_recovered(spark, sf001):
    lines = read_table(spark, sf001, "conversations")
    hidden = (F.xxhash64("conv_id", "turn") % 10 == 0)
    found = format_turns(lines.withColumn("role", F.when(~hidden, F.initcap("role"))))
    assert found.count() == lines.count()
    both = found.withColumnRenamed("role", "found").join(lines.filter(hidden), ["conv_id", "turn"])
    assert both.agg(F.avg((F.col("role") == F.col("found")).cast("int"))).first()[0] > 0.95


def test_rendered_turns(spark):
    # A made-up transcript: markers in the role column, in the text, and missing.
    lines = [(1, 0, "Human", "Hi?"), (1, 1, None, "Bot: Hello."), (1, 2, None, None), (1, 3, "user", "Bye"), (None, 0, None, "x")]
    rows = format_turns(spark.createDataFrame(lines, "conv_id long, turn int, role string, text string"), chunk=2, margin=1)
    rendered = "".join(r.rendered for r in rows.filter("conv_id = 1").orderBy("turn").collect())
    assert rendered.startswith("<|im_start|>user\nHi?<|im_end|>\n<|im_start|>assistant\nHello.")
    assert rendered.endswith("<|im_start|>user\nBye<|im_end|>\n")
    assert format_turns(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


def test_one_long_transcript_is_spread_over_chunks(spark):
    # A made-up transcript; every tenth line lost its marker.
    n = 3000
    lines = spark.range(n).select(F.lit("c").alias("conv_id"), F.col("id").alias("turn"), F.when(
        F.col("id") % 10 != 7, F.when(F.col("id") % 2 == 0, "user").otherwise("assistant")).alias("role"), F.lit("Yes").alias("text"))
    rows = format_turns(lines, chunk=100, margin=10).orderBy("turn").collect()
    assert [r.role for r in rows] == ["user", "assistant"] * (n // 2)
    assert "".join(r.rendered for r in rows).count("<|im_start|>") == n


def test_speakers_named_only_at_the_start_of_a_transcript(spark):
    # Made-up transcripts: only the first two lines name their speaker.
    lines = spark.range(1800).select(
        F.floor(F.col("id") / 600).alias("conv_id"), (F.col("id") % 600).alias("turn"), F.when(F.col("id") % 600 < 2, F.when(
            F.col("id") % 2 == 0, "assistant").otherwise("user")).alias("role"), F.lit("Yes").alias("text"))
    known = spark.range(400).select(F.lit(9).alias("conv_id"), F.col("id").alias("turn"), F.when(
        F.col("id") % 2 == 0, "assistant").otherwise("user").alias("role"), F.lit("Yes").alias("text"))
    lines = lines.union(known)
    rows = format_turns(lines, chunk=70).orderBy("conv_id", "turn").collect()
    assert [r.role for r in rows] == ["assistant", "user"] * 1100
    assert rows == format_turns(lines, chunk=5000).orderBy("conv_id", "turn").collect()
    rendered = "".join(r.rendered for r in rows)
    assert rendered.count("<|im_start|>") == rendered.count("<|im_end|>") == 2200


def test_transcript_in_one_text(spark):
    # Made-up transcripts, each in one text.
    texts = ["\nUser: Hi?\nBot:\nHello.\n\nAll is well.\nUser: Fine", "User: Hi?\nBot: Hello.\nUser: Why?"] + ["User: Hi?\nBot: Yes\nIt is."] * 50
    lines = spark.createDataFrame([(i, 0, None, text) for i, text in enumerate(texts)], "conv_id long, turn int, role string, text string")
    rows = format_turns(lines, chunk=3).orderBy("conv_id", "line").collect()
    assert [r.role for r in rows] == ["user", "assistant", "user"] * 2 + ["user", "assistant"] * 50
    assert "".join(r.rendered for r in rows if r.conv_id == 0) == (
        "<|im_start|>user\nHi?<|im_end|>\n<|im_start|>assistant\nHello.\n\nAll is well.<|im_end|>\n<|im_start|>user\nFine<|im_end|>\n")


def test_repeated_lines_are_all_rendered(spark):
    lines = spark.createDataFrame([(1, 0, "user", "Hi")] * 300, "conv_id long, turn int, role string, text string")
    assert format_turns(lines, chunk=64, margin=4).count() == 300
