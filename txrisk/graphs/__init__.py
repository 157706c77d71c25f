"""Graph algorithms over accounts, IP addresses and merchants, implemented with iterative joins."""
