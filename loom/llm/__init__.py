"""Operators that prepare text, vectors and web pages for training language models.

* ``quality``    - text statistics, plain rules and robust outlier rejection
* ``language``   - language identification by naive Bayes over character n-grams
* ``near_copies``- SimHash fingerprints and groups of near-identical documents
* ``passages``   - removal of word sequences that occur more than once
* ``packing``    - tokenizing and packing documents into fixed-length sequences
* ``pieces``     - subword encoding and decoding with a weighted transducer
* ``warc``       - writing web archives and reading them back
* ``licenses``   - licence notices, spelled exactly or nearly so
* ``sharding``   - stable placement of documents on a tree of shards
* ``neighbours`` - exact top-k search by inner product
* ``codes``     - vector compression by product codes
* ``resampling``- drawing the documents that resemble a target collection
* ``mixing``    - mixing sources to target weights
* ``jobs``       - jobs over a folder of tables, each ``(spark, data_dir) -> DataFrame``
"""
