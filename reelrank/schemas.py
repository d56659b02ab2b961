"""Schemas of the loaded tables and of the results the jobs return."""

from __future__ import annotations

from pyspark.sql import types as T

MOVIES = T.StructType(
    [
        T.StructField("movieId", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.ArrayType(T.StringType())),
    ]
)

RATINGS = T.StructType(
    [
        T.StructField("userId", T.LongType()),
        T.StructField("movieId", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

TAGS = T.StructType(
    [
        T.StructField("userId", T.LongType()),
        T.StructField("movieId", T.LongType()),
        T.StructField("tag", T.StringType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

SCORES = T.StructType(
    [
        T.StructField("userId", T.LongType()),
        T.StructField("movieId", T.LongType()),
        T.StructField("predicted_rating", T.DoubleType()),
    ]
)

RECOMMENDATION_ITEM = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.ArrayType(T.StringType())),
        T.StructField("predicted_rating", T.DoubleType()),
    ]
)

NESTED_RECOMMENDATIONS = T.StructType(
    [
        T.StructField("userId", T.LongType()),
        T.StructField("recommendation", T.ArrayType(RECOMMENDATION_ITEM)),
    ]
)

FACTORS = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("features", T.ArrayType(T.FloatType())),
    ]
)
