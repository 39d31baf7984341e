"""logvane: Spark jobs for media-service and web-shop logs.

The package turns landed access, service, purchase, traffic and app logs,
plus the subscriber, order, rating and catalog tables, into reports,
rankings, geolocation, text indexes, stream metrics, statistics, features,
models and recommendations.  Every job is a DataFrame plan that Catalyst
optimises; Python code runs inside tasks only where Spark has no built-in.

Layout:
    sources    reading tables and files, writing tables and files
    functions  Column expressions for parsing log fields
    operators  reusable DataFrame operators (range join, ranking, sampling, ...)
    plans      the jobs, one function of (spark, data_dir) per report
    streaming  Structured Streaming jobs and sinks
"""

__version__ = "0.1.0"
