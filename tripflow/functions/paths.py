"""Expressions for relative, `/`-separated file paths."""


def is_hidden(path: str) -> str:
    """True if any path segment starts with `_` or a dot, as for marker files and incomplete uploads."""
    rooted_path = f"concat('/', {path})"
    return f"(contains({rooted_path}, '/_') OR contains({rooted_path}, '/.'))"


def top_folder(path: str) -> str:
    return f"substring_index({path}, '/', 1)"


def file_name(path: str) -> str:
    return f"substring_index({path}, '/', -1)"


def parent_folder(path: str) -> str:
    """Return the path before the last slash, or an empty string for a file at the root."""
    return f"left({path}, length({path}) - length({file_name(path)}) - 1)"


def truncate_folder_name(name: str) -> str:
    """Shorten a name to a prefix and a hash if escaping could push it past the 255-byte file name limit."""
    escaped_length = f"length(url_encode(replace({name}, '*', '/')))"
    within_limit = f"octet_length({name}) <= 80 OR {escaped_length} <= 240"
    return f"if({within_limit}, {name}, concat(left({name}, 40), '~', sha1({name})))"


def decode_uri(uri: str) -> str:
    """Decode a percent-encoded URI, preserving plus signs instead of converting them to spaces."""
    return f"url_decode(replace({uri}, '+', '%2B'))"
