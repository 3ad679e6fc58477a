"""Jobs: each public function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder of Parquet tables (``pair_records.parquet``,
``graph_vertices.parquet``, ...).  Jobs that save tables write them under a
fresh folder of ``spark.checkpoint.dir`` unless given ``out_dir``.
"""
