"""Query functions.  Each takes ``(spark, root, ...)`` - ``root`` is the folder
holding the landing tables - and returns a lazy DataFrame."""
