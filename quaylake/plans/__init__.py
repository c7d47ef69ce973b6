"""Jobs: one function per published table or report, each taking ``(spark, root)``."""
