['vip', 'verified', 'previously_verified', 'unverified']
