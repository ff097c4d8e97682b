"""labelcraft: tabular and text classification on Spark.

The package is organised by what a module does:

* ``sources``   read raw inputs (CSV, JSON Lines, Parquet tables) and write
                results and fitted models;
* ``functions`` column expressions (text, dates, labels, JSON, padding);
* ``operators`` DataFrame-to-DataFrame steps: projections, encoders,
                vocabularies, splits, metrics and model builders;
* ``plans``     end-to-end jobs composed from the pieces above, each a
                function of ``(spark, data_dir)``;
* ``streaming`` Structured Streaming versions of the ingest and scoring jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
