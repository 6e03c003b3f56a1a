"""DataFrame transformations that compute the balance from raw sheets, grants and orders."""
