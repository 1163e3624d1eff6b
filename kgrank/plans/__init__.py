"""Query plan building blocks that keep work balanced under key skew."""
