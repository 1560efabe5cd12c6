"""Preparing text for language-model training, as Spark jobs.

Each module is one operator over a DataFrame of documents, pages or vectors:

* ``language``    which language a text is written in
* ``tokens``      byte-pair token ids and back
* ``neighbours``  nearest vectors by inner product
* ``secrets``     credentials left in text
* ``mixing``      how often to use each document so that domains meet target shares
* ``lines``       lines repeated across documents
* ``exact``       identical texts, against a persistent index
* ``near``        nearly identical texts
* ``toxicity``    how abusive a text is
* ``pages``       the article text of web pages
* ``divergence``  how much sources differ in the words they use
* ``clusters``    vectors grouped around centroids
* ``packing``     documents packed into training windows without padding

``queries`` holds the jobs that run them over a folder of tables, and ``words``
the word hashing that several of them share.
"""
