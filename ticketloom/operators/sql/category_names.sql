['Platform Functionality', 'Payments & Funds', 'KYC & Verification', 'API & Integrations', 'Other']
