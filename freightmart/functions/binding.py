"""Local variable bindings within a SQL expression."""


def let(body: str, **bindings: str) -> str:
    """Wrap ``body`` in named bindings, each of which may reference earlier ones.

    Each binding is evaluated once per row. A column might instead be inlined into a lambda and evaluated per element.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body
