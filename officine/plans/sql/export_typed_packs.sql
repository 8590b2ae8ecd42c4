SELECT cip13, cis, price, price_with_fee, fee, rate_pct, declared_on FROM typed_packs
