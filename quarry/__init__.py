"""quarry: PySpark analytics jobs over text corpora, rentals, planet catalogues,
follower graphs, weather series and key lists, with seeded hashing and
HyperLogLog distinct counting.

Subpackages: ``functions`` (column expressions), ``sources`` (readers and
writers), ``operators`` (DataFrame-to-DataFrame operators), ``plans`` (jobs
over a folder of tables) and ``streaming`` (streams and incremental loads).
"""
