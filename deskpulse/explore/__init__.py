"""Short ad hoc helpdesk queries, one for each DataFrame operation used in the models.

Each is named after its operation and runs on a directory of helpdesk tables. They are examples to read
and adapt: each shows how the library implements the operation, including how it avoids common Spark
pitfalls.
"""
