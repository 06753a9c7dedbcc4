"""Job entry points. Each job reads a source directory, runs operators, writes its changes and returns a result.

Every job is called as ``job(spark, source, ...)``. ``source`` is a directory of tables or the output directory of
an upstream job. Jobs that write also take ``output``; see ``claimloom.sources.outputs`` for rerun semantics.
"""
