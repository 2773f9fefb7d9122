"""Read-only analyses built as lazy DataFrame plans.

Each subpackage has a `queries` module with one function per result, taking (spark, data), and an
`sql` module with equivalent plain SQL that the tests use as a reference.
"""
