"""Column rules: each takes and returns a ``Column`` and runs inside codegen."""
