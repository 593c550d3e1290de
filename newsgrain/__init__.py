"""newsgrain: Spark-native analytics for large news archives.

Subpackages:
    sources    CSV, Parquet, JDBC and catalog readers and writers
    functions  column expressions (strict ISO dates, headline tokens, rubric folding)
    operators  DataFrame -> DataFrame analyses (cleaning, volume, keywords, feed,
               sketches, similarity, graphs, learning)
    plans      jobs that store tables, publishing, the resumable pipeline, and one
               function of (spark, data_dir) per question
    streaming  Structured Streaming over crawl deliveries
"""
