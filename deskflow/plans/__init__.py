"""Catalogue reports: read-only questions about members, bookings, billing and access."""
