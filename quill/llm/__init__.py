"""Preparation of text corpora for language-model training, as Spark jobs.

Every operator takes and returns DataFrames and works on whole texts. Texts are
handled in blocks of bounded size; whatever documents must learn from each
other travels through shuffles keyed by content, never through the driver.
"""
