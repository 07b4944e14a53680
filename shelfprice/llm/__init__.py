"""Operators for preparing language-model training text with Spark.

Each module holds one operator with its own interface:

* ``exact_dedup``      equal texts, found through a Bloom filter of repeated digests
* ``simhash``          near-duplicate texts by SimHash fingerprints
* ``line_dedup``       near-duplicate lines by edit distance
* ``decontaminate``    benchmark passages inside documents
* ``language_id``      naive Bayes language identification
* ``ngram_model``      n-gram language-model training and scoring
* ``secret_scan``      credentials in text
* ``pii``              personal data in text
* ``url_filter``       URL rules and URL lists
* ``mixing``           mixing sources to target weights
* ``main_text``        the article of a web page
* ``importance``       a draw of the documents most like a target corpus
* ``divergence``       how the sources of a language differ in their terms

``queries`` applies each of them to a folder of tables.
"""
