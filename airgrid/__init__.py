"""airgrid: hourly, per-district urban air quality analytics on Apache Spark.

The library reads road traffic counts, air-quality readings and daily weather
records, combines them into one row per district and hour, and turns that
table into reports, regressions and a model-ready training export.

Layout:

- ``airgrid.sources``   declared schemas, readers, the air line parser, sinks
- ``airgrid.functions`` column expressions (time checks, parsing, rounding, bins,
  least-squares statistics)
- ``airgrid.operators`` DataFrame-to-DataFrame steps for traffic, air, weather,
  features, training, regression and analysis
- ``airgrid.plans``     end-to-end jobs taking ``(spark, data_dir)``
- ``airgrid.streaming`` incremental versions of the hourly aggregates
"""

__version__ = "0.1.0"
