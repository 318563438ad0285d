"""Named queries over a warehouse directory. Each is a function of ``(spark, warehouse)``.

A plan only passes tables to the operators, jobs and reports that implement the logic. Plans that
persist data write to a new path in the shared directory, then read it back and return the result.
"""
