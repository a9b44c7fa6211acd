"""Daily opening and closing account balances: break detection, repair and the balance mart."""
