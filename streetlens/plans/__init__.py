"""Reports and jobs composed from the operators. Each module offers
DataFrame-level functions and, for convenience, functions of
``(spark, data_dir)`` that read the landed tables of a data folder."""
