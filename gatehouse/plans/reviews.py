"""What buyers complain about: words that mark bad reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.functions.columns import plain_words
from gatehouse.operators.relational import null_safe_join
from gatehouse.session import ensure_checkpoint_dir
from gatehouse.sources.tables import Marketplace

#: Reviews of up to this score are bad.
BAD_SCORE = 2

BAD_REVIEW_WORDS_SQL = """
WITH r AS (SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * FROM order_reviews)),
w AS (SELECT id, order_id, review_score <= 2 AS bad, unnest(list_distinct(regexp_extract_all(
        lower(strip_accents(concat_ws(chr(10), review_comment_title, review_comment_message))),
        '\\p{L}+'))) AS word FROM r),
c AS (SELECT DISTINCT i.order_id, p.product_category_name
      FROM order_items i LEFT JOIN products p ON i.product_id = p.product_id),
j AS (SELECT * FROM w JOIN c ON w.order_id = c.order_id),
t AS (SELECT product_category_name, COUNT(DISTINCT id) FILTER (WHERE bad) / COUNT(DISTINCT id) AS share
      FROM j GROUP BY 1)
SELECT j.product_category_name, word, COUNT(*) AS reviews, COUNT(*) FILTER (WHERE bad) AS bad_reviews,
       COUNT(*) FILTER (WHERE bad) / COUNT(*) / nullif(any_value(share), 0) AS lift
FROM j JOIN t ON j.product_category_name IS NOT DISTINCT FROM t.product_category_name GROUP BY 1, 2
"""


def bad_review_words(reviews: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """How often each word occurs in the reviews of a product category, and in its bad ones.

    ``lift`` says how many times more often than usual a review with the word is bad. A repeated
    review counts once, and once for every category in its order; NULL is a category of its own.
    Words are cut before reviews meet categories, so no text is copied, and both counts are summed up
    on each task before they are shuffled.
    """
    ensure_checkpoint_dir(reviews.sparkSession)
    words = (reviews.distinct()
             .select("order_id", (F.col("review_score") <= BAD_SCORE).cast("bigint").alias("bad"),
                     plain_words("review_comment_title", "review_comment_message").alias("words"))
             .where(F.size("words") > 0))
    categories = (items.select("order_id", "product_id").distinct()
                  .join(products.select("product_id", "product_category_name"), "product_id", "left")
                  .select("order_id", "product_category_name").distinct())
    # NULL stands for the review as a whole, so one pass gives the totals of each category too.
    counted = (words.join(categories, "order_id")
               .select("product_category_name", "bad", F.explode(
                   F.concat("words", F.array(F.lit(None).cast("string")))).alias("word"))
               .groupBy("product_category_name", "word")
               .agg(F.count(F.lit(1)).alias("reviews"), F.sum("bad").alias("bad_reviews"))
               .checkpoint())
    usual = counted.where("word IS NULL").select(
        "product_category_name", (F.col("bad_reviews") / F.col("reviews")).alias("share"))
    return null_safe_join(counted.where("word IS NOT NULL"), usual, ["product_category_name"]).select(
        "product_category_name", "word", "reviews", "bad_reviews",
        F.try_divide(F.col("bad_reviews") / F.col("reviews"), "share").alias("lift"))


def run_bad_review_words(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = Marketplace(spark, source_dir)
    return bad_review_words(shop.reviews, shop.items, shop.products)
