"""A sorted set implemented as an immutable AVL tree. None represents the empty tree."""

from typing import Any, NamedTuple


class Tree(NamedTuple):
    left: "Tree | None"
    key: Any
    right: "Tree | None"
    height: int


def _height(tree: Tree | None) -> int:
    return tree.height if tree else 0


def _joined(left: Tree | None, key: Any, right: Tree | None) -> Tree:
    return Tree(left, key, right, 1 + max(_height(left), _height(right)))


def _rotate_right(left: Tree, key: Any, right: Tree | None) -> Tree:
    return _joined(left.left, left.key, _joined(left.right, key, right))


def _rotate_left(left: Tree | None, key: Any, right: Tree) -> Tree:
    return _joined(_joined(left, key, right.left), right.key, right.right)


def _rebalance(left: Tree | None, key: Any, right: Tree | None) -> Tree:
    if _height(left) > _height(right) + 1:
        if _height(left.right) > _height(left.left):
            left = _rotate_left(left.left, left.key, left.right)
        return _rotate_right(left, key, right)
    if _height(right) > _height(left) + 1:
        if _height(right.left) > _height(right.right):
            right = _rotate_right(right.left, right.key, right.right)
        return _rotate_left(left, key, right)
    return _joined(left, key, right)


def insert(tree: Tree | None, key: Any) -> Tree:
    """Return a new tree with `key` inserted. The key must not already be present."""
    if tree is None:
        return _joined(None, key, None)
    if key < tree.key:
        return _rebalance(insert(tree.left, key), tree.key, tree.right)
    return _rebalance(tree.left, tree.key, insert(tree.right, key))


def remove(tree: Tree, key: Any) -> Tree | None:
    """Return a new tree with `key` removed. The key must be present."""
    if key < tree.key:
        return _rebalance(remove(tree.left, key), tree.key, tree.right)
    if key > tree.key:
        return _rebalance(tree.left, tree.key, remove(tree.right, key))
    if tree.left is None:
        return tree.right
    predecessor = max_key(tree.left)
    return _rebalance(remove(tree.left, predecessor), predecessor, tree.right)


def max_key(tree: Tree) -> Any:
    while tree.right:
        tree = tree.right
    return tree.key


def ceiling(tree: Tree | None, key: Any) -> Any:
    """Return the smallest key greater than or equal to `key`, or None if there is none."""
    candidate = None
    while tree:
        candidate, tree = (
            (candidate, tree.right) if tree.key < key else (tree.key, tree.left)
        )
    return candidate
