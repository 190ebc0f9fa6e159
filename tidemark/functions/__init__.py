"""Column expressions: tokenizers, JSON access and the scalar families."""
