"""DataFrame operators that return exact results and keep work distributed under data skew."""
