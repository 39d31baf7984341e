"""Text-file jobs: word counts, term counts per file, inverted index, TF-IDF, bigrams.

Words for counting are the tokens between single spaces, empty tokens
dropped, case and accents kept.  TF-IDF and bigrams lower-case the line and
split on runs of whitespace.  All counts are partial/final aggregations, so
a very frequent word is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvane.functions.fields import words_by_pattern, words_lower_whitespace, words_on_single_space
from logvane.operators.hot_join import join_by_frequency
from logvane.operators.ranking import top_n_per_group
from logvane.session import materialize, work_path
from logvane.sources.tables import read_table


def words(spark: SparkSession, root: str, *keep: str) -> DataFrame:
    """One row per word occurrence (single-space split), with ``keep`` columns."""
    lines = read_table(spark, root, "text_files", "line", *keep)
    return lines.select(*keep, F.explode(words_on_single_space(F.col("line"))).alias("word"))


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Case-sensitive word counts over all lines."""
    return words(spark, root).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


WORD_COUNT_SQL = """
SELECT w AS word, count(*) AS count
FROM (SELECT unnest(string_split(line, ' ')) AS w FROM text_files)
WHERE w <> '' GROUP BY w"""


def write_word_counts(counts: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store counts as text lines 'word,count'."""
    counts.select(F.concat_ws(",", "word", F.col("count").cast("string")).alias("value")) \
        .write.mode(mode).text(path)


def store_word_counts(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Count the words once, store the counts as 'word,count' lines and return them."""
    counts = materialize(word_count(spark, root))
    write_word_counts(counts, path or work_path(spark, "word_counts"))
    return counts


def salted_word_count(spark: SparkSession, root: str, salts: int = 16) -> DataFrame:
    """Word counts in two steps, (word, salt) then word, for texts where one word dominates.

    The salt is a hash of the line id and the word's position in the line,
    so a very frequent word is counted by many tasks before the final sum.
    """
    from logvane.operators.skew import salted_count

    lines = read_table(spark, root, "text_files", "line_id", "line")
    tokens = lines.select("line_id", F.posexplode(words_on_single_space(F.col("line"))).alias("pos", "word"))
    return salted_count(tokens, "word", ["line_id", "pos"], salts=salts, name="count")


SALTED_WORD_COUNT_SQL = WORD_COUNT_SQL


def distinct_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of different words."""
    return words(spark, root).select("word").distinct().agg(F.count(F.lit(1)).alias("distinct_words"))


DISTINCT_WORD_COUNT_SQL = """
SELECT count(DISTINCT w) AS distinct_words
FROM (SELECT unnest(string_split(line, ' ')) AS w FROM text_files) WHERE w <> ''"""


def term_document_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each word in each file."""
    return words(spark, root, "file_name").groupBy("word", "file_name").agg(F.count(F.lit(1)).alias("count"))


TERM_DOCUMENT_COUNTS_SQL = """
SELECT w AS word, file_name, count(*) AS count
FROM (SELECT file_name, unnest(string_split(line, ' ')) AS w FROM text_files)
WHERE w <> '' GROUP BY w, file_name"""


def postings(term_counts: DataFrame) -> DataFrame:
    """Per word, tab-joined 'file-->count' entries ordered by file name."""
    entry = F.struct("file_name", "count")
    listed = term_counts.groupBy("word").agg(F.sort_array(F.collect_list(entry)).alias("_p"))
    text = F.array_join(F.transform("_p", lambda e: F.concat(e["file_name"], F.lit("-->"),
                                                             e["count"].cast("string"))), "\t")
    return listed.select("word", text.alias("postings"), F.size("_p").cast("bigint").alias("n_files"))


def inverted_index(spark: SparkSession, root: str) -> DataFrame:
    """Per word, a postings string of every file holding it, with counts."""
    return postings(term_document_counts(spark, root))


INVERTED_INDEX_SQL = f"""
WITH t AS ({TERM_DOCUMENT_COUNTS_SQL})
SELECT word, string_agg(file_name || '-->' || CAST(count AS VARCHAR), chr(9) ORDER BY file_name) AS postings,
       count(*) AS n_files
FROM t GROUP BY word"""


def build_inverted_index(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the (word, file, count) table, then the index built from it; returns the stored index."""
    out_dir = out_dir or work_path(spark, "inverted_index")
    term_document_counts(spark, root).write.mode("errorifexists").parquet(f"{out_dir}/term_counts")
    index = postings(spark.read.parquet(f"{out_dir}/term_counts"))
    index.write.mode("errorifexists").parquet(f"{out_dir}/index")
    return spark.read.parquet(f"{out_dir}/index")


def text_tf_idf(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF of each lower-cased word per file: tf * ln((N + 1) / (df + 1))."""
    lines = read_table(spark, root, "text_files", "file_name", "line")
    n_files = lines.select("file_name").distinct().count()
    tokens = lines.select("file_name", F.explode(words_lower_whitespace(F.col("line"))).alias("word"))
    tf = tokens.groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("tf"))
    df = tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log(F.lit(float(n_files + 1)) / (F.col("df") + 1))
    return tf.join(df, "word").select("file_name", "word", (F.col("tf") * idf).alias("weight"))


TEXT_TF_IDF_SQL = r"""
WITH n AS (SELECT count(DISTINCT file_name) AS n FROM text_files),
tok AS (SELECT file_name, unnest(list_filter(regexp_split_to_array(lower(line), '\s+'), lambda x: x <> '')) AS word
        FROM text_files),
tf AS (SELECT file_name, word, count(*) AS tf FROM tok GROUP BY 1, 2),
df AS (SELECT word, count(*) AS df FROM tf GROUP BY word)
SELECT file_name, word, tf * ln((n.n + 1.0) / (df + 1.0)) AS weight FROM tf JOIN df USING (word), n"""


def text_bigram_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of adjacent lower-cased token pairs within lines."""
    lines = read_table(spark, root, "text_files", "line")
    t = words_lower_whitespace(F.col("line"))
    pairs = F.when(F.size(t) >= 2, F.transform(F.sequence(F.lit(0), F.size(t) - 2),
                                               lambda i: F.concat(F.get(t, i), F.lit(" "), F.get(t, i + 1))))
    return (lines.select(F.explode(pairs).alias("bigram"))
            .groupBy("bigram").agg(F.count(F.lit(1)).alias("count")))


TEXT_BIGRAM_COUNTS_SQL = r"""
WITH t AS (SELECT list_filter(regexp_split_to_array(lower(line), '\s+'), lambda x: x <> '') AS t FROM text_files),
b AS (SELECT unnest(list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS bigram FROM t
      WHERE len(t) >= 2)
SELECT bigram, count(*) AS count FROM b GROUP BY bigram"""


TEXT_PER_TASK = 4 << 20  # bytes of text whose words one task counts


def words_per_document(docs: DataFrame, size: int) -> DataFrame:
    """How often each document of ``doc_id`` and ``text`` has each of its words; the texts have ``size`` bytes in all.

    The counts of a text take far more memory than the text.  So texts are
    dealt over tasks before they are split, and their words stay there.
    """
    dealt = docs.repartition(size // TEXT_PER_TASK + 1, "doc_id")
    words = dealt.select("doc_id", F.explode(words_by_pattern(F.col("text"))).alias("word"))
    return words.groupBy("doc_id", "word").agg(F.count("*").alias("tf"))


def document_keywords(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` words of each document with the highest TF-IDF weight, tf * ln((N + 1) / (df + 1)).

    Words are runs of a to z, digits and '_'.  Words of very many documents
    are looked up where the document is, so none gathers in one task.
    """
    docs = read_table(spark, root, "documents", "doc_id", "text")
    n_docs, size = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    tf = materialize(words_per_document(docs, size or 0))
    df = materialize(tf.groupBy("word").agg(F.count("*").alias("df")))
    total = df.agg(F.sum("df")).first()[0] or 0
    weight = F.col("tf") * F.log(F.lit(float(n_docs + 1)) / (F.col("df") + 1))
    weighed = join_by_frequency(tf, df, "word", "df", total, group="doc_id").select("doc_id", "word", weight.alias("weight"))
    best = top_n_per_group(weighed, ["doc_id"], [F.desc(F.round("weight", 9)), F.asc("word")], n)
    return best.select("doc_id", "rank", "word", "weight")


DOCUMENT_KEYWORDS_SQL = """
WITH w AS (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS word FROM documents),
tf AS (SELECT doc_id, word, count(*) AS tf FROM w GROUP BY 1, 2),
df AS (SELECT word, count(*) AS df FROM tf GROUP BY 1),
n AS (SELECT count(*) AS n FROM documents),
v AS (SELECT doc_id, word, tf * ln((n.n + 1.0) / (df + 1.0)) AS weight FROM tf JOIN df USING (word), n)
SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY round(weight, 9) DESC, word) AS INTEGER) AS rank,
       word, weight
FROM v QUALIFY rank <= 10"""
