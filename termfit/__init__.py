"""Keyword mining and one-vs-rest text classification on Spark.

Given a table of labelled text, such as job postings and their titles, the
library cleans and tokenizes the corpus, ranks each class's most distinctive
words by class-level TF-IDF, turns those words into presence features, trains
elastic-net logistic models per class, and scores new text, such as résumés,
against one role or a bank of categories, in batch or as a stream.
"""
