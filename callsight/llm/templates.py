"""Chat template compiler: parsing, constant folding and compilation to closures."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from callsight.llm.template_syntax import (
    OPERATIONS,
    Apply,
    Assign,
    Block,
    IfStatement,
    Conditional,
    Constant,
    Emit,
    Expression,
    Generation,
    Name,
    TemplateError,
    SyntaxTree,
    parse,
)

# During constant folding, each name in scope maps to its constant value, or to itself if unknown.
_Bindings = dict[str, Constant | Name]
_Scope = dict[str, object]


@dataclass
class RenderedText:
    """Rendered text and the code point ranges produced by ``generation`` blocks."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    @property
    def text(self) -> str:
        return "".join(self.pieces)


class ChatTemplate:
    """A compiled template that can reference ``constants``, the current message and ``loop``.

    As in Jinja, variables set in a turn are local to that turn. Each turn therefore depends only on
    its message and position, so a long conversation can be rendered in independent chunks.
    """

    def __init__(
        self, source: str, constants: Mapping[str, str | int | bool] | None = None
    ):
        self.tree = fold_constants(parse(source), constants or {})
        self._opening, self._turn, self._closing = map(
            _compile_block, (self.tree.opening, self.tree.turn, self.tree.closing)
        )

    def render(
        self,
        messages: Sequence[Mapping[str, str]],
        start_index: int = 0,
        total: int | None = None,
    ) -> RenderedText:
        """Render ``messages``, the chunk at ``start_index`` of a ``total``-message conversation."""
        total = len(messages) if total is None else total
        out, scope = RenderedText(), {}
        self._opening(scope, out if start_index == 0 else RenderedText())
        for index, message in enumerate(messages, start_index):
            loop = {"index0": index, "index": index + 1, "length": total}
            loop |= {"first": index == 0, "last": index == total - 1}
            self._turn(scope | {self.tree.variable: message, "loop": loop}, out)
        if start_index + len(messages) == total:
            self._closing(scope, out)
        return out


def fold_constants(tree: SyntaxTree, constants: Mapping[str, object]) -> SyntaxTree:
    """Evaluate constant expressions, eliminate dead branches and merge adjacent literals."""
    bindings: _Bindings = {name: Constant(value) for name, value in constants.items()}
    opening = _fold_block(tree.opening, bindings)
    turn = _fold_block(
        tree.turn, bindings | {name: Name(name) for name in (tree.variable, "loop")}
    )
    return SyntaxTree(opening, tree.variable, turn, _fold_block(tree.closing, bindings))


def _fold_block(block: Block, bindings: _Bindings) -> Block:
    folded = []
    for statement in block:
        for result in _fold_statement(statement, bindings):
            match folded[-1:], result:
                case _, Emit(Constant("")):
                    pass
                case [Emit(Constant(previous))], Emit(Constant(current)):
                    folded[-1] = Emit(Constant(f"{previous}{current}"))
                case _:
                    folded.append(result)
    return tuple(folded)


def _fold_statement(
    statement: Emit | Assign | IfStatement | Generation, bindings: _Bindings
) -> Block:
    match statement:
        case Emit(value):
            return (Emit(_fold_expression(value, bindings)),)
        case Assign(name, value):
            value = _fold_expression(value, bindings)
            bindings[name] = value if isinstance(value, Constant) else Name(name)
            return (Assign(name, value),)
        case Generation(body):
            return (Generation(_fold_block(body, bindings)),)
        case IfStatement(test, then, otherwise):
            test = _fold_expression(test, bindings)
            if isinstance(test, Constant):
                return _fold_block(then if test.value else otherwise, bindings)
            then_env = dict(bindings)
            else_env = dict(bindings)
            branch = IfStatement(
                test, _fold_block(then, then_env), _fold_block(otherwise, else_env)
            )
            for name in then_env | else_env:
                bindings[name] = (
                    then_env[name]
                    if then_env.get(name) is else_env.get(name)
                    else Name(name)
                )
            return (branch,)


def _fold_expression(value: Expression, bindings: _Bindings) -> Expression:
    match value:
        case Name(name):
            if name not in bindings:
                raise TemplateError(f"unknown name {name!r}")
            return bindings[name]
        case Apply(operation, operands):
            operands = tuple(
                _fold_expression(operand, bindings) for operand in operands
            )
            if not all(isinstance(operand, Constant) for operand in operands):
                return Apply(operation, operands)
            try:
                return Constant(
                    OPERATIONS[operation](*(operand.value for operand in operands))
                )
            except (TypeError, LookupError, ArithmeticError) as error:
                raise TemplateError(
                    f"{operation!r} cannot be applied: {error}"
                ) from error
        case Conditional(test, then, otherwise):
            test = _fold_expression(test, bindings)
            if isinstance(test, Constant):
                return _fold_expression(then if test.value else otherwise, bindings)
            return Conditional(
                test,
                _fold_expression(then, bindings),
                _fold_expression(otherwise, bindings),
            )
    return value


def _compile_block(block: Block) -> Callable[[_Scope, RenderedText], None]:
    steps = [_compile_statement(statement) for statement in block]

    def run(scope: _Scope, out: RenderedText) -> None:
        for step in steps:
            step(scope, out)

    return run


def _compile_statement(
    statement: Emit | Assign | IfStatement | Generation,
) -> Callable[[_Scope, RenderedText], None]:
    match statement:
        case Emit(value):
            evaluate = _compile_expression(value)

            def run(scope: _Scope, out: RenderedText) -> None:
                out.pieces.append(text := str(evaluate(scope)))
                out.length += len(text)

        case Assign(name, value):
            evaluate = _compile_expression(value)

            def run(scope: _Scope, out: RenderedText) -> None:
                scope[name] = evaluate(scope)

        case Generation(body):
            body_fn = _compile_block(body)

            def run(scope: _Scope, out: RenderedText) -> None:
                start, n_prior_spans = out.length, len(out.spans)
                body_fn(scope, out)
                out.spans[n_prior_spans:] = [(start, out.length)]

        case IfStatement(test, then, otherwise):
            test_fn = _compile_expression(test)
            then_fn = _compile_block(then)
            else_fn = _compile_block(otherwise)

            def run(scope: _Scope, out: RenderedText) -> None:
                (then_fn if test_fn(scope) else else_fn)(scope, out)

    return run


def _compile_expression(value: Expression) -> Callable[[_Scope], object]:
    match value:
        case Constant(constant):
            return lambda scope: constant
        case Name(name):
            return lambda scope: scope[name]
        case Apply(operation, operands):
            op_fn = OPERATIONS[operation]
            arg_fns = [_compile_expression(arg) for arg in operands]
            return lambda scope: op_fn(*[arg_fn(scope) for arg_fn in arg_fns])
        case Conditional(test, then, otherwise):
            test_fn, then_fn, else_fn = map(
                _compile_expression, (test, then, otherwise)
            )
            return lambda scope: then_fn(scope) if test_fn(scope) else else_fn(scope)
